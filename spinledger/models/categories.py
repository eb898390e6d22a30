"""Categorize transactions using special cases, manual overrides and prioritized regex rules."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.operators.lookups import salted_lookup
from spinledger.operators.numbering import number_rows
from spinledger.operators.patterns import with_first_match, is_valid_regex
from spinledger.runtime.frames import union_by_name

REVIEW_LABEL = "Transação não Identificada - Avaliar"

# Rules are evaluated in this order, ascending with nulls last.
RULE_ORDER = ("nr_prioridade", "ds_regex", "ds_categoria")


@dataclass(frozen=True)
class SpecialCase:
    """A label for ledger rows that match a SQL condition. Takes precedence over the regex rules."""

    label: str
    condition: str
    beats_override: bool = False


@dataclass(frozen=True)
class LabelPolicy:
    """Business settings for resolving the final label from an override and a matched rule."""

    special_cases: tuple[SpecialCase, ...] = ()
    """Evaluated first, in order."""
    small_amount_labels: tuple[str, ...] = ()
    """Labels valid only up to the price of a few cycles. Amounts of ``review_from`` or more are flagged for review."""
    review_from: float = 80
    review_label: str = REVIEW_LABEL


ACCOUNT_POLICY = LabelPolicy(
    special_cases=(
        SpecialCase(
            "Ciclo Interno Lavanderia",
            "contains(texto_busca, 'deb cartao') AND vl_transacao = 0.01",
            beats_override=True,
        ),
        SpecialCase(
            "Tarifa DOC/TED Sisprime",
            "fl_debito AND ds_historico = 'doc/tedinternet' AND vl_transacao = 8",
        ),
        SpecialCase("Conta de Internet", "ds_descricao_origem = 'net servicos'"),
    ),
    small_amount_labels=("Estorno ciclos PIX",),
)

CARD_POLICY = LabelPolicy(
    small_amount_labels=("Pagamento de Cliente via PIX", "Estorno para Cliente via PIX")
)

POLICIES = {"account": ACCOUNT_POLICY, "card": CARD_POLICY}


def with_rule(ledger_df: DataFrame, category_rules: DataFrame) -> DataFrame:
    """Add a ``rule`` struct column with the first rule whose regex matches the search text."""
    return with_first_match(
        ledger_df, "texto_busca", category_rules, "ds_regex", RULE_ORDER, "rule"
    )


def with_override(ledger_df: DataFrame, category_overrides: DataFrame) -> DataFrame:
    """Add the manual ``override`` label by transaction fingerprint. The overrides table holds it in ``texto_busca``."""
    overrides_df = category_overrides.selectExpr(
        "cd_transacao", "texto_busca AS override"
    )
    return salted_lookup(ledger_df, overrides_df, ["cd_transacao"])


def resolve_label(policy: LabelPolicy, rule_column: str = "rule") -> Column:
    """Return the final label for a ledger row with rule and ``override`` columns. The result is never null."""
    has_no_override = F.isnull("override")
    special_case_labels = [
        F.when(
            F.expr(case.condition) & (has_no_override | case.beats_override), case.label
        )
        for case in policy.special_cases
    ]
    base_label = F.ifnull("override", f"{rule_column}.ds_categoria")
    needs_review = base_label.isin(*policy.small_amount_labels) & (
        F.col("vl_transacao") >= policy.review_from
    )
    return F.coalesce(
        *special_case_labels,
        F.when(needs_review, policy.review_label),
        base_label,
        F.lit(policy.review_label),
    )


def categorize(
    ledger_df: DataFrame,
    category_rules: DataFrame,
    category_overrides: DataFrame,
    policy: LabelPolicy,
) -> DataFrame:
    """Add ``rule``, ``override`` and the final ``label``, preserving the row count."""
    return with_override(
        with_rule(ledger_df, category_rules), category_overrides
    ).withColumn("label", resolve_label(policy))


def account_transactions(
    account_ledger: DataFrame,
    category_rules: DataFrame,
    category_overrides: DataFrame,
    *,
    policy: LabelPolicy = ACCOUNT_POLICY,
) -> DataFrame:
    """Return the categorized account ledger."""
    return categorize(account_ledger, category_rules, category_overrides, policy)


def card_transactions(
    card_ledger: DataFrame,
    category_rules: DataFrame,
    category_overrides: DataFrame,
    *,
    policy: LabelPolicy = CARD_POLICY,
) -> DataFrame:
    """Return the categorized card ledger."""
    return categorize(card_ledger, category_rules, category_overrides, policy)


def ledger(account_ledger: DataFrame, card_ledger: DataFrame) -> DataFrame:
    """Union the account and card ledgers, adding a ``source`` column."""
    return union_by_source(account_ledger, card_ledger)


def transactions(
    account_transactions: DataFrame, card_transactions: DataFrame
) -> DataFrame:
    """Union the categorized account and card ledgers, adding a ``source`` column."""
    return union_by_source(account_transactions, card_transactions)


def union_by_source(account_df: DataFrame, card_df: DataFrame) -> DataFrame:
    """Union account and card rows, setting ``source`` to ``account`` or ``card``."""
    return union_by_name(
        [
            account_df.withColumn("source", F.lit("account")),
            card_df.withColumn("source", F.lit("card")),
        ]
    )


def rule_book(category_rules: DataFrame) -> DataFrame:
    """Deduplicate rules and number them in evaluation order, with a ``copies`` count and a ``usable`` regex flag."""
    distinct_rules_df = category_rules.groupBy(*RULE_ORDER).agg(
        F.count("*").alias("copies")
    )
    return number_rows(
        distinct_rules_df.withColumn("usable", is_valid_regex(F.col("ds_regex"))),
        "rule_no",
        *RULE_ORDER,
    )
