"""The relations of one build over a folder of raw tables, each defined once.

``Tables`` reads the raw Parquet files under their declared schemas and derives
the cleaned tables, sessions and marts lazily; a relation used by several
results is defined in one place, so Catalyst sees the same plan (and can
reuse its exchanges) wherever it is needed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cohortly.operators import cleaning, cohorts, experiments, funnel, ltv, sessions
from cohortly.sources.raw import read_raw
from cohortly.sources.sinks import Warehouse


class Tables:
    """Relations of one build.

    With ``store_sessions``, the sessionized events are written once to the
    warehouse's staging namespace and read back: jobs that read sessions in
    several places then share one computation (and a lost executor recomputes
    from the stored files), and cleaned events are taken from the stored
    sessions instead of being deduplicated again.
    """

    def __init__(self, spark: SparkSession, data_dir: str, store_sessions: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.store_sessions = store_sessions

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    def store_marts(self) -> dict[str, DataFrame]:
        """Store the five marts; those per cohort are computed from the stored ones per user."""
        warehouse = Warehouse(self.spark)
        self.user_ltv = warehouse.store(self.user_ltv, "user_ltv")
        return {name: df if name == "user_ltv" else warehouse.store(df, name) for name, df in self.marts().items()}

    @cached_property
    def users(self) -> DataFrame:
        return cleaning.clean_users(self.raw("app_users"))

    @cached_property
    def events(self) -> DataFrame:
        if self.store_sessions:
            return self.sessions.drop("session_id")
        return cleaning.clean_events(self.raw("event_log"))

    @cached_property
    def transactions(self) -> DataFrame:
        return cleaning.clean_transactions(self.raw("payments"))

    @cached_property
    def assignments(self) -> DataFrame:
        return cleaning.clean_assignments(self.raw("experiment_assignments"))

    @cached_property
    def sessions(self) -> DataFrame:
        labelled = sessions.clean_and_sessionize(self.raw("event_log"))
        if not self.store_sessions:
            return labelled
        return Warehouse(self.spark).store(labelled, "sessionize_events", namespace="staging")

    @cached_property
    def session_summary(self) -> DataFrame:
        return sessions.session_summary(self.sessions)

    @cached_property
    def cohorts(self) -> DataFrame:
        return cohorts.signup_cohorts(self.users)

    @cached_property
    def activity(self) -> DataFrame:
        return cohorts.weekly_activity(self.events)

    @cached_property
    def funnel(self) -> DataFrame:
        return funnel.funnel_conversion(self.sessions)

    @cached_property
    def retention(self) -> DataFrame:
        return cohorts.retention_cohorts(self.cohorts, self.activity)

    @cached_property
    def user_ltv(self) -> DataFrame:
        return ltv.user_ltv(self.cohorts, self.transactions)

    @cached_property
    def cohort_ltv(self) -> DataFrame:
        return ltv.cohort_ltv(self.user_ltv)

    @cached_property
    def completions(self) -> DataFrame:
        return experiments.user_completions(self.sessions)

    @cached_property
    def experiment_results(self) -> DataFrame:
        return experiments.experiment_results(self.completions, self.assignments)

    @cached_property
    def experiment_results_by_experiment(self) -> DataFrame:
        return experiments.experiment_results_by_experiment(self.completions, self.assignments)

    def marts(self) -> dict[str, DataFrame]:
        return {
            "funnel_conversion": self.funnel,
            "retention_cohorts": self.retention,
            "user_ltv": self.user_ltv,
            "cohort_ltv": self.cohort_ltv,
            "experiment_results": self.experiment_results,
        }


class StoredTables(Tables):
    """Relations of a build over the raw tables that the warehouse stores, instead of a folder of raw files."""

    def __init__(self, spark: SparkSession, store_sessions: bool = False):
        super().__init__(spark, "", store_sessions)

    def raw(self, name: str) -> DataFrame:
        return Warehouse(self.spark).read(name, namespace="raw")
