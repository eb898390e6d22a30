"""Test previews of proposed category rule changes. All transactions and rules are synthetic."""

from random import Random

from spinledger.cli import QUERIES, main
from spinledger.models.categories import REVIEW_LABEL, RULE_ORDER
from spinledger.operators import patterns
from spinledger.runtime.frames import create_literal_df
from spinledger.sources.inputs import read_input
from tests.support.rows import (
    assert_rows,
    landed,
    table,
    values,
    write_data_folder,
    write_files,
)


def test_combined_matching_finds_first_match_per_rule_table(spark, monkeypatch):
    monkeypatch.setattr(patterns, "PATTERNS_PER_PASS", 6)
    rng = Random(0)
    choices = (
        [None, 1, 2, 3],
        [None, "(", "a", "ab", "^b", "c$", "bc|ca", "cc", "aa"],
        [None, "x", "y"],
    )
    rule_tables = {
        name: table(
            spark,
            "category_rules",
            [tuple(map(rng.choice, choices)) for _ in range(size)],
        )
        for name, size in {"old": 9, "new": 12, "none": 0}.items()
    }
    texts_df = create_literal_df(
        spark,
        [("".join(rng.choices("abc", k=3)),) for _ in range(60)] + [(None,)],
        "text string",
    )
    expected_df = texts_df
    for name, rules_df in rule_tables.items():
        expected_df = patterns.with_first_match(
            expected_df, "text", rules_df, "ds_regex", RULE_ORDER, name
        )
    assert_rows(
        patterns.with_first_matches(
            texts_df, "text", rule_tables, "ds_regex", RULE_ORDER
        ),
        expected_df.collect(),
    )


def test_shared_pattern_is_evaluated_once_without_shuffle(spark, plan_of):
    old_rules_df = table(
        spark, "category_rules", [(1, "1+", "a"), (2, "1+", "b"), (3, "2+", "c")]
    )
    rule_tables = {
        "old": old_rules_df,
        "new": old_rules_df.where("nr_prioridade > 1").union(
            table(spark, "category_rules", [(0, "3+", "d")])
        ),
    }
    matched_df = patterns.with_first_matches(
        spark.range(9).selectExpr("string(id) AS t"),
        "t",
        rule_tables,
        "ds_regex",
        RULE_ORDER,
    )
    plan = plan_of(
        matched_df.where("old.ds_categoria IS DISTINCT FROM new.ds_categoria")
    )
    assert plan.count("RLIKE") == 3 and "Exchange" not in plan


def test_preview_is_empty_for_unchanged_rules(spark, odd_dir):
    assert QUERIES["preview_rule_change"](
        spark, odd_dir, read_input(spark, odd_dir, "category_rules")
    ).isEmpty()


def test_preview_respects_overrides_and_special_cases(spark, tmp_path, capsys):
    def make_debit(description, amount):
        return {"data": "05/03/2025", "historico": description, "debito": amount}

    raw_rows = landed(
        *map(
            make_debit,
            ["pix", "pix", "pix", "deb cartao pix", "luz"],
            ["10", "80", "7", "0,01", "1"],
        )
    )
    tables = {
        "raw_bank1": raw_rows,
        "category_rules": [(1, "pix", "Pix"), (2, "luz", "Luz")],
    }
    fingerprints_df = QUERIES["account_fingerprints"](
        spark, write_data_folder(tmp_path, **tables)
    )
    (override_fingerprint,) = values(
        fingerprints_df.where("vl_transacao = 7"), "cd_transacao"
    )
    write_data_folder(
        tmp_path, **tables, category_overrides=[(override_fingerprint, "By hand")]
    )
    write_files(
        tmp_path,
        {
            "edit/category_rules.csv": f"{','.join(RULE_ORDER)}\n1,pix,Estorno ciclos PIX\n9,luz,Luz\n"
        },
    )
    assert main(["preview", str(tmp_path), str(tmp_path / "edit")]) == 0
    label_changes = sorted(
        row.split("\t")[2:] for row in capsys.readouterr().out.splitlines()[1:]
    )
    assert label_changes == [
        ["Pix", "Estorno ciclos PIX", "1", "10.00"],
        ["Pix", REVIEW_LABEL, "1", "80.00"],
    ]
