"""Reconcile provisional streaming verdicts with daily batch verdicts, which include late data."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit, when

from trawlwatch.dates import ProcessDates
from trawlwatch.functions.requests import agent_key, decode_agent_key
from trawlwatch.functions.rules import RISK_BANDS
from trawlwatch.sources.layers import Layer
from trawlwatch.sources.warehouse import Warehouse
from trawlwatch.streaming.sessions import SESSION_VERDICTS

# Archive of streaming verdicts, retained after the daily verdicts overwrite them.
PROVISIONAL_VERDICTS = replace(SESSION_VERDICTS, name="provisional_verdicts")
VERDICT_CORRECTIONS = Layer(
    "verdict_corrections",
    """src_ip string, user_agent string, session_start_ts timestamp, session_date date,
    provisional_requests bigint, provisional_band string, daily_requests bigint, daily_band string,
    outcome string""",
    "session_date",
    rebalanced=True,
)
_VERDICT_KEY = ["session_start_ts", "src_ip", "agent_key", "session_date"]


def reconcile_verdicts(
    warehouse: Warehouse, daily: DataFrame, dates: ProcessDates = None
) -> DataFrame:
    """Overwrite the dates' streaming verdicts with daily ones and return each verdict's outcome.

    ``warehouse`` is the verdict stream's output location. Outcomes other than ``confirmed`` are
    written to ``verdict_corrections``. Streaming verdicts are archived before being overwritten,
    so reconciliation is idempotent, even after an interrupted run.
    """
    unsettled = _with_agent_key(
        warehouse.read(SESSION_VERDICTS, dates).filter(~col("is_settled"))
    )
    archived = _with_agent_key(warehouse.read(PROVISIONAL_VERDICTS, dates))
    warehouse.append(
        PROVISIONAL_VERDICTS, unsettled.join(archived, _VERDICT_KEY, "left_anti")
    )
    daily = warehouse.with_external(SESSION_VERDICTS, daily).read(
        SESSION_VERDICTS, dates
    )
    outcomes = compare_verdicts(warehouse.read(PROVISIONAL_VERDICTS, dates), daily)
    warehouse.write(
        VERDICT_CORRECTIONS, outcomes.filter("outcome != 'confirmed'"), dates
    )
    warehouse.write(SESSION_VERDICTS, daily.withColumn("is_settled", lit(True)), dates)
    return outcomes


def compare_verdicts(provisional: DataFrame, daily: DataFrame) -> DataFrame:
    """Compare provisional and daily verdicts by visitor and session start.

    Each verdict is classified as added, withdrawn, raised, lowered or confirmed.
    """

    def select_with_prefix(prefix: str, verdicts: DataFrame) -> DataFrame:
        prefixed_columns = (
            f"request_count AS {prefix}_requests",
            f"risk_band AS {prefix}_band",
        )
        return _with_agent_key(verdicts).selectExpr(*_VERDICT_KEY, *prefixed_columns)

    def get_severity(prefix: str) -> Column:
        return -array_position(lit(list(RISK_BANDS)), col(f"{prefix}_band"))

    provisional_severity = get_severity("provisional")
    daily_severity = get_severity("daily")
    outcome = (
        when(provisional_severity.isNull(), "added")
        .when(daily_severity.isNull(), "withdrawn")
        .when(daily_severity > provisional_severity, "raised")
        .when(daily_severity < provisional_severity, "lowered")
        .otherwise("confirmed")
    )
    return (
        select_with_prefix("provisional", provisional)
        .join(select_with_prefix("daily", daily), _VERDICT_KEY, "full")
        .withColumns({"user_agent": decode_agent_key(), "outcome": outcome})
        .select(VERDICT_CORRECTIONS.columns)
    )


def _with_agent_key(verdicts: DataFrame) -> DataFrame:
    return verdicts.withColumn("agent_key", agent_key())
