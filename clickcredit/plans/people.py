"""Cross-device attribution: who is one person, and what brought that person's purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcredit.operators import people
from clickcredit.plans.common import raw_events, staged_events


def attribute_across_devices(spark: SparkSession, data_dir: str, logins: DataFrame, out_dir: str) -> DataFrame:
    """Attribute every purchase over all browsers of its person, by ``logins`` (user_pseudo_id, account).

    Stores the table of browsers and people below ``out_dir`` as ``people``.
    """
    path = f"{out_dir}/people"
    people.join_browsers(raw_events(spark, data_dir).select(people.USER), logins).write.mode("overwrite").parquet(path)
    return people.attribute_people(staged_events(spark, data_dir), spark.read.parquet(path))
