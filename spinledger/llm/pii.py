"""Find and redact personal data with boosted trees over candidate spans, in built-in expressions only.

Generators of high recall propose spans that may overlap (see ``pii_candidates``). Those that a base rule proves are
always personal data. Boosted trees judge the others by format and context, and one is redacted if its calibrated
probability reaches the threshold of its kind.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.llm.boosting import BoostedTrees, fit_boosted_trees
from spinledger.llm.columns import (
    let,
    sanitize_utf8,
    prefix_scan,
    slice_utf32,
    with_struct_fields,
)
from spinledger.llm.pii_candidates import (
    PII_KINDS,
    candidates,
    extract_candidate_features,
)


@dataclass(frozen=True)
class PiiModel:
    """The trees, and the least probability at which a span is redacted for each of ``KINDS``."""

    trees: BoostedTrees
    thresholds: tuple[float, ...]


def fit_pii(
    examples: DataFrame, miss_cost: float = 2.0, max_candidates: int = 50_000
) -> PiiModel:
    """Learn from labelled rows of ``text`` and ``spans``, an array of ``kind``, ``start`` and ``end``.

    A candidate is right if it covers a labelled span of its kind. At most ``max_candidates`` are used, chosen by
    hash, and a quarter of the texts is held out for calibration. Each kind's threshold is the one that costs least
    on those, where a miss costs ``miss_cost`` times a needless redaction. Null texts have no candidates, and null
    spans count as none. Examples without any candidate, as an empty table is, are refused with a ``ValueError``.
    """
    proposed = examples.select(
        "text",
        "spans",
        F.explode(let(sanitize_utf8("text"), candidates)).alias("candidate"),
    )
    candidate = F.col("candidate")

    def is_covered(span: Column) -> Column:
        within = (candidate["start"] <= span["start"]) & (
            span["end"] <= candidate["end"]
        )
        return within & (span["kind"] == _span_kind(candidate))

    chosen = (
        proposed.where("NOT candidate.base")
        .orderBy(F.xxhash64("text", "candidate"))
        .limit(max_candidates)
    )
    rows = chosen.select(
        extract_candidate_features(candidate),
        F.coalesce(F.exists("spans", is_covered), F.lit(False)),
        F.pmod(F.xxhash64("text"), 4) == 0,
        "candidate.kind_no",
    ).collect()
    if not rows:
        raise ValueError("the examples hold no candidate to learn from")
    measures, labels, held_out, kind_nos = map(np.array, zip(*rows, strict=True))
    trees, chances = fit_boosted_trees(measures, labels, held_out)
    by_kind = [held_out & (kind_nos == no) for no in range(len(PII_KINDS))]
    return PiiModel(
        trees,
        tuple(
            _select_threshold(chances[own], labels[own], miss_cost) for own in by_kind
        ),
    )


def find_pii(documents: DataFrame, model: PiiModel, text: str = "text") -> DataFrame:
    """Add ``pii_spans``, ordered by start and then as in ``KINDS``, and the ``redacted`` text.

    A span has its ``kind``, ``start`` and ``end`` in code points from 0 with the end exclusive, whether it is a
    ``base`` span, and its ``probability``. Base spans all stay, even where they overlap. Another is left out if it
    lies within a span that stays; of two with the same extent the likelier stays. In the redacted text a span
    becomes a mark such as ``[EMAIL]``, and everything else is unchanged.

    Null and empty texts have no spans and stay as they are. Rows are handled one by one, repeated ones too, and
    nothing is shuffled. A text of any length is searched whole. Input columns of these two names are replaced and
    all others stay, also in an empty table.
    """

    def report(whole: Column, spans: Column) -> Column:
        redacted = F.when(F.size(spans) > 0, _redact_spans(whole, spans)).otherwise(
            F.col(text)
        )
        return F.struct(spans.alias("pii_spans"), redacted.alias("redacted"))

    found = let(
        sanitize_utf8(text),
        lambda whole: let(_spans(whole, model), lambda spans: report(whole, spans)),
    )
    return with_struct_fields(documents, found)


def _spans(text: Column, model: PiiModel) -> Column:
    def judged(candidate: Column) -> Column:
        chance = F.when(candidate["base"], 1.0).otherwise(
            let(extract_candidate_features(candidate), model.trees.probability)
        )
        # In this order of fields, sorting puts a span before all that lie within it.
        return F.struct(
            candidate["start"].alias("start"),
            (-candidate["end"]).alias("minus_end"),
            (~candidate["base"]).alias("added"),
            (-chance).alias("minus_chance"),
            candidate["kind_no"].alias("kind_no"),
        )

    def outermost(spans: Column) -> Column:
        def stays(span: Column, reached: Column) -> Column:
            return ~span["added"] | reached.isNull() | (span["minus_end"] < reached)

        reach = prefix_scan(spans["minus_end"], F.least)
        return let(
            reach,
            lambda ends: F.filter(
                spans, lambda span, at: stays(span, F.get(ends, at - 1))
            ),
        )

    def by_start_and_kind(one: Column, other: Column) -> Column:
        same_start = one["start"] == other["start"]
        return F.when(same_start, one["kind_no"] - other["kind_no"]).otherwise(
            one["start"] - other["start"]
        )

    def public(span: Column) -> Column:
        return F.struct(
            _span_kind(span).alias("kind"),
            span["start"].alias("start"),
            (-span["minus_end"]).alias("end"),
            (~span["added"]).alias("base"),
            (-span["minus_chance"]).alias("probability"),
        )

    thresholds = F.lit(list(model.thresholds))
    scored = F.transform(candidates(text), judged)
    selected = F.sort_array(
        F.filter(
            scored, lambda span: -span["minus_chance"] >= thresholds[span["kind_no"]]
        )
    )
    return F.transform(
        F.array_sort(let(selected, outermost), by_start_and_kind), public
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    def rewrite(wide: Column, reach: Column) -> Column:
        def up_to(span: Column, at: Column) -> Column:
            done = F.coalesce(F.get(reach, at - 1), F.lit(0))
            kept = slice_utf32(wide, done, F.greatest(done, span["start"]))
            return F.when(
                span["end"] > done,
                F.concat(kept, F.lit("["), F.upper(span["kind"]), F.lit("]")),
            )

        rest = slice_utf32(wide, F.array_max(reach), F.length(text))
        return F.concat(F.array_join(F.transform(spans, up_to), ""), rest)

    reach = prefix_scan(spans["end"], F.greatest)
    return let(
        F.encode(text, "UTF-32"),
        lambda wide: let(reach, lambda ends: rewrite(wide, ends)),
    )


def _span_kind(span: Column) -> Column:
    return F.lit(list(PII_KINDS))[span["kind_no"]]


def _select_threshold(
    chances: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Of equally cheap thresholds, the one nearest to what perfect calibration would call for."""
    options = sorted(
        np.arange(1, 20) / 20, key=lambda option: abs(option - 1 / (1 + miss_cost))
    )
    costs = [
        miss_cost * (chances[labels] < option).sum()
        + (chances[~labels] >= option).sum()
        for option in options
    ]
    return float(options[np.argmin(costs)])
