"""Plan the time windows to extract from each source.

A foundation run backfills a fixed historical range. An incremental run starts shortly before the high-water
mark (the latest ingested record) to pick up late-arriving changes. ``modes`` may include either or both.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinledger.functions.parsing import day_first_date
from spinledger.functions.times import instant
from spinledger.models.silver import entity
from spinledger.operators.payloads import Field, read_fields
from spinledger.operators.windows import split_date_ranges, split_timestamp_ranges
from spinledger.quality.landed import FOUNDATION, INCREMENTAL
from spinledger.runtime.frames import create_literal_df, union_by_name
from spinledger.sources.pos_pages import SALE_FILTERS, SALES
from spinledger.storage.raw import RawTable
from spinledger.storage.summary import IncrementalAggregate

RUN_MODES = (FOUNDATION, INCREMENTAL)


@dataclass(frozen=True)
class Schedule[Moment: (date, datetime)]:
    """The extraction range and window settings for a source."""

    history_start: Moment
    history_end: Moment
    window_days: int
    """Maximum number of days that the source returns per request."""
    overlap: timedelta = timedelta()
    """Lookback from the high-water mark for an incremental run."""
    ahead: timedelta = timedelta()
    """Lookahead from the current time for an incremental run, to include future-dated records."""


BANK1_SCHEDULE = Schedule(
    date(2023, 12, 14), date(2025, 12, 31), 150, ahead=timedelta(days=2)
)
BANK2_SCHEDULE = Schedule(
    date(2024, 3, 27),
    date(2025, 12, 31),
    150,
    overlap=timedelta(days=60),
    ahead=timedelta(days=90),
)
POS_SCHEDULE = Schedule(
    datetime(2024, 4, 1),
    datetime(2025, 12, 31, 23, 59, 59),
    90,
    overlap=timedelta(seconds=5),
)


def validate_mode(mode: str) -> str:
    """Return ``mode`` if it is a known run mode, otherwise raise ``ValueError``."""
    if mode not in RUN_MODES:
        raise ValueError(
            f"unknown run mode {mode!r}; choose from {', '.join(RUN_MODES)}"
        )
    return mode


def statement_windows(
    raw_bank1: DataFrame,
    raw_bank2: DataFrame,
    *,
    today: date,
    modes: Sequence[str] = RUN_MODES,
    bank1: Schedule[date] = BANK1_SCHEDULE,
    bank2: Schedule[date] = BANK2_SCHEDULE,
) -> DataFrame:
    """Return the date windows to export from bank 1 and from the card acquirer (``bank2``)."""

    def plan_source_windows(
        source: str, raw_df: DataFrame, date_field: str, schedule: Schedule[date]
    ) -> DataFrame:
        # Deduplicate the date strings so that each is parsed only once.
        dates_df = read_fields(raw_df, {"text": Field(date_field)}).distinct()
        watermark_df = dates_df.agg(
            F.lit(source).alias("source"),
            F.max(day_first_date(F.col("text"))).alias("high_water_mark"),
        )
        incremental_start = F.date_sub("high_water_mark", schedule.overlap.days)
        bounds = map(
            F.lit,
            (schedule.history_start, schedule.history_end, today + schedule.ahead),
        )
        return split_date_ranges(
            _build_extraction_ranges(watermark_df, modes, incremental_start, *bounds),
            schedule.window_days,
        )

    plans = [
        plan_source_windows("bank1", raw_bank1, "data", bank1),
        plan_source_windows("bank2", raw_bank2, "data_de_vencimento", bank2),
    ]
    return _select_window_columns(union_by_name(plans), "source")


def api_windows(
    raw_pos: DataFrame,
    *,
    now: datetime,
    modes: Sequence[str] = RUN_MODES,
    companies: Sequence[str] = (),
    schedule: Schedule[datetime] = POS_SCHEDULE,
) -> DataFrame:
    """Return the sales windows to request for each company (``cnpj``) that has sales or is listed in ``companies``."""
    return plan_windows_from_watermarks(
        _extract_sale_times(raw_pos),
        now=now,
        modes=modes,
        companies=companies,
        schedule=schedule,
    )


def get_sales_watermarks(raw_pos: RawTable) -> DataFrame:
    """Return each company's ``high_water_mark``. Results are persisted, so each call parses only new loads."""
    return IncrementalAggregate(
        raw_pos, "marks", _extract_sale_times, _get_max_watermark_per_company
    ).current()


def plan_windows_from_watermarks(
    marks: DataFrame,
    *,
    now: datetime,
    modes: Sequence[str] = RUN_MODES,
    companies: Sequence[str] = (),
    schedule: Schedule[datetime] = POS_SCHEDULE,
) -> DataFrame:
    """Like ``api_windows``, but from ``cnpj`` and ``high_water_mark`` rows, using each company's latest watermark."""
    companies_df = create_literal_df(
        marks.sparkSession, [(cnpj,) for cnpj in companies], "cnpj string"
    )
    watermarks_df = _get_max_watermark_per_company(union_by_name([marks, companies_df]))
    incremental_start = F.col("high_water_mark") - schedule.overlap
    bounds = map(
        instant, (schedule.history_start, schedule.history_end, now + schedule.ahead)
    )
    return _select_window_columns(
        split_timestamp_ranges(
            _build_extraction_ranges(watermarks_df, modes, incremental_start, *bounds),
            schedule.window_days,
        ),
        "cnpj",
    )


def _extract_sale_times(raw_pos: DataFrame) -> DataFrame:
    sales_df = read_fields(entity(raw_pos, SALES), SALE_FILTERS).where(
        "cnpj IS NOT NULL"
    )
    return sales_df.selectExpr("cnpj", "sold_at AS high_water_mark")


def _get_max_watermark_per_company(marks: DataFrame) -> DataFrame:
    return marks.groupBy("cnpj").agg(F.max("high_water_mark").alias("high_water_mark"))


def _build_extraction_ranges(
    marks: DataFrame,
    modes: Sequence[str],
    incremental_start: Column,
    history_start: Column,
    history_end: Column,
    incremental_end: Column,
) -> DataFrame:
    is_incremental = F.col("run_mode") == INCREMENTAL
    return marks.withColumn(
        "run_mode", F.explode(F.lit([validate_mode(mode) for mode in modes]))
    ).withColumns(
        {
            "range_start": F.ifnull(
                F.when(is_incremental, incremental_start), history_start
            ),
            "range_end": F.when(is_incremental, incremental_end).otherwise(history_end),
        }
    )


def _select_window_columns(windows_df: DataFrame, key_col: str) -> DataFrame:
    return windows_df.select(
        key_col,
        "run_mode",
        "window_no",
        "window_start",
        "window_end",
        "high_water_mark",
    )
