"""Attribution over all browsers of a person, found by the accounts that they log in to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit import schemas
from clickcredit.operators import attribution as A
from clickcredit.operators import sessions as S
from clickcredit.operators.components import label_components

USER = "user_pseudo_id"
PERSON = "person_id"


def join_browsers(users: DataFrame, logins: DataFrame) -> DataFrame:
    """(user_pseudo_id, person_id) of every user in ``users`` and ``logins`` (user_pseudo_id, account).

    Browsers that share an account are one person, also through a chain of others. A person is named
    by its smallest user id; a browser that shares none is a person of its own. Logins without a user
    or an account say nothing; repeated ones change nothing.
    """
    known = logins.select(USER, "account").where(F.col(USER).isNotNull() & F.col("account").isNotNull()).distinct()
    # Linking each browser to the smallest one of its account joins them all without making pairs.
    least = known.groupBy("account").agg(F.min(USER).alias("b"))
    people = label_components(known.join(least, "account").select(F.col(USER).alias("a"), "b"))
    everyone = users.select(USER).union(known.select(USER)).where(F.col(USER).isNotNull()).distinct()
    found = people.select(F.col("id").alias(USER), F.col("component").alias(PERSON))
    return everyone.join(found, USER, "left").select(USER, F.coalesce(PERSON, USER).alias(PERSON))


def attribute_people(staged: DataFrame, people: DataFrame, lookback_days: int = A.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Attributed conversions, each over the touches of all browsers of its person.

    ``people`` is the table of ``join_browsers``. Users that it doesn't list are people of their own.
    """
    # Most people have one browser. Only the others' events need another name.
    others = people.where(F.col(USER) != F.col(PERSON))
    named = staged.join(others, USER, "left").withColumn(USER, F.coalesce(PERSON, USER)).drop(PERSON)
    credit = A.attribute(named, lookback_days).withColumnRenamed(USER, PERSON)
    owners = S.conversions(staged).select("conversion_id", USER)
    own, *rest = schemas.ATTRIBUTED_COLUMNS[1:]
    return credit.join(owners, "conversion_id").select("conversion_id", own, PERSON, *rest)
