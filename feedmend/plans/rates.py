"""Jobs that process exchange-rate API responses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, max_by, struct

from feedmend.sources.rates import parse_responses, rate_entries, unusable_responses
from feedmend.sources.tables import Tables
from feedmend.storage.scratch import Scratch

QUOTE = ["base", "rate_date", "symbol"]


def flatten_rate_history(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    base: str = "USD",
    symbols: tuple[str, ...] = ("USD", "CAD"),
    start: date = date(2018, 1, 1),
    end: date = date(2019, 6, 1),
) -> DataFrame:
    """Return one row per response, date and symbol for a base currency. Quarantine failed and unparseable responses."""
    tables = Tables(spark, data_dir, warehouse)
    responses = parse_responses(tables.read("rate_responses")).filter(
        isnotnull("problem") | (col("base") == base)
    )
    in_scope = (
        col("symbol").isin(*symbols)
        & col("rate_date").between(start, end)
        & isnull("problem")
    )
    with Scratch(spark) as scratch, tables.warehouse.transaction() as transaction:
        entries = scratch.keep(
            rate_entries(responses)
            .filter(isnull("symbol") | in_scope)
            .drop("day_key", "rate_text")
        )
        history = entries.filter("symbol IS NOT NULL").select(
            "response_id", "rate_date", "symbol", "rate"
        )
        transaction.replace("rate_history", history)
        transaction.replace("unusable_rate_responses", unusable_responses(entries))
    return tables.warehouse.read("rate_history")


def quarantine_bad_rates(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Quarantine every response and individual rate that cannot be loaded, with a reason, so none is silently dropped.

    A 'failed' or 'unreadable' response produces one row, with its body stored in ``quarantined_rates``. This includes
    responses with a null in place of a day's rates, although the load jobs still use their other days. Other responses
    produce one row per invalid entry: 'bad_day', 'no_rate', or 'too_large' (more than ten integer digits).
    """
    tables = Tables(spark, data_dir, warehouse)
    entries = rate_entries(
        parse_responses(tables.read("rate_responses"), allow_null_days=False)
    )
    invalid = entries.filter("problem IS NOT NULL").withColumnRenamed(
        "problem", "reason"
    )
    columns = "response_id", "base", "day_key", "symbol", "rate_text", "reason", "body"
    return tables.warehouse.publish("quarantined_rates", invalid.select(*columns)).drop(
        "body"
    )


def upsert_daily_rates(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert the latest rate per base currency, date and symbol from the responses into ``daily_rates``.

    A second table tracks the latest observation of each distinct rate. Merging into it is idempotent and commutative,
    so ``versions`` stays correct when responses are loaded out of order, incrementally or more than once.
    """
    tables = Tables(spark, data_dir, warehouse)
    for table in ("rate_sightings", "daily_rates"):
        tables.warehouse.compact(table)
    valid = rate_entries(parse_responses(tables.read("rate_responses"))).filter(
        "problem IS NULL"
    )
    with Scratch(spark) as scratch, tables.warehouse.transaction() as transaction:
        observations = scratch.keep(
            _latest_observations(
                valid.withColumn("seen", struct("fetched_at", "response_id"))
            )
        )
        if "rate_sightings" in tables.warehouse:
            existing = tables.warehouse.read("rate_sightings").join(
                observations, QUOTE, "left_semi"
            )
            observations = scratch.keep(
                _latest_observations(observations.unionByName(existing))
            )
        latest = observations.groupBy(*QUOTE).agg(
            max_by("rate", "seen").alias("rate"),
            F.max("seen")["response_id"].alias("response_id"),
            count("*").alias("versions"),
        )
        transaction.upsert("rate_sightings", observations, key=[*QUOTE, "rate"])
        transaction.upsert("daily_rates", latest, key=QUOTE)
    return tables.warehouse.read("daily_rates")


def _latest_observations(observations: DataFrame) -> DataFrame:
    return observations.groupBy(*QUOTE, "rate").agg(F.max("seen").alias("seen"))
