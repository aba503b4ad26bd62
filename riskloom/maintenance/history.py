"""History tables for company scores and risk level validity periods."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.storage.tables import KeyedTable

PERIOD_COLUMNS = (
    "company_name",
    "valid_from",
    "valid_to",
    "risk_level",
    "previous_level",
    "opening_score",
)


def write_history(history: DataFrame, path: str) -> DataFrame:
    """Write scores partitioned by ``as_of``, overwriting only the dates in the input, and return the full table."""
    writer = (
        history.hint("rebalance", "as_of")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy("as_of").parquet(path)
    return (
        history.sparkSession.read.schema(history.schema)
        .parquet(path)
        .selectExpr(*history.columns)
    )


class LevelPeriods:
    """SCD Type 2 table with one row per company and period at a risk level. Open periods have a null ``valid_to``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.rows = KeyedTable(
            spark, f"{folder}/risk_level_periods", ["company_name", "valid_from"]
        )

    def load(self, history: DataFrame, through: date) -> None:
        """Run the initial load from the score history up to and including ``through``."""
        date_window = "OVER (PARTITION BY company_name ORDER BY valid_from)"
        periods = (
            history.filter(f"as_of <= DATE '{through}'")
            .selectExpr(
                "company_name",
                "as_of AS valid_from",
                "risk_level",
                "risk_score AS opening_score",
            )
            .selectExpr("*", f"lag(risk_level) {date_window} AS previous_level")
            .filter("risk_level IS DISTINCT FROM previous_level")
            .selectExpr("*", f"lead(valid_from) {date_window} AS valid_to")
        )
        self.rows.upsert(
            _date_to_batch_id(through), periods.selectExpr(*PERIOD_COLUMNS)
        )

    def merge_run(self, scores: DataFrame, as_of: date) -> None:
        """Close the current period and open a new one for each company whose level changed. This is idempotent."""
        current = (
            self.read()
            .filter("valid_to IS NULL")
            .selectExpr("company_name", "struct(*) AS open")
        )
        new_row = f"DATE '{as_of}', date(NULL), risk_level, open.risk_level, risk_score"
        closed_row = f"open.valid_from, DATE '{as_of}', open.risk_level, open.previous_level, open.opening_score"
        changes = (
            scores.join(current, "company_name", "left")
            .filter("risk_level IS DISTINCT FROM open.risk_level")
            .selectExpr(
                "company_name",
                f"stack(2, {new_row}, {closed_row}) AS ({', '.join(PERIOD_COLUMNS[1:])})",
            )
            .filter("valid_from IS NOT NULL")
        )
        self.rows.upsert(_date_to_batch_id(as_of), changes)

    def read(self) -> DataFrame:
        """Return all periods, both open and closed."""
        return self.rows.read()


def _date_to_batch_id(run_date: date) -> int:
    return int(f"{run_date:%Y%m%d}")
