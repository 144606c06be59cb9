"""Accounts that probably belong to one person.

Sign-ups are never matched by name, so one person can hold several accounts, with a
typing slip, another accent or another case in the name. Two accounts match when their
names differ by one character at most, their countries are the same and their birth
years differ by one at most; matches of matches belong together.

Names are not compared with each other one by one. Two names that differ by one
character become the same when the right character is left out of each, so a name only
meets those that share such a shortened form. There are few of these,
because accounts with the same name and birth year are combined first.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from watchstar.operators.groups import connected_groups
from watchstar.operators.joins import dimension_join
from watchstar.sources.storage import fixed


@F.pandas_udf(StringType())
def without_accents(texts: pd.Series) -> pd.Series:
    """Texts in canonical decomposition, without the combining marks that leaves."""
    return texts.map(
        lambda text: "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M"), na_action="ignore"
    )


def plain(text: Column) -> Column:
    """``text`` as it is compared: no accents, lower case, single spaces, none at the ends."""
    return F.trim(F.regexp_replace(F.lower(without_accents(text)), r"(?U)\s+", " "))


def shortened(name: Column) -> Column:
    """Hashes of ``name`` and of every form of it that lacks one character."""
    without = F.transform(F.sequence(F.lit(1), F.length(name)), lambda k: F.xxhash64(F.concat(F.substring(name, F.lit(1), k - 1), F.substring(name, k + 1, F.length(name)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(name)), without))


def similar_names(names: DataFrame) -> DataFrame:
    """country, name, other: all pairs of ``names`` (country, name) in one country that differ by one character, both ways."""
    forms = names.select("country", "name", F.explode(shortened(F.col("name"))).alias("form"))
    others = forms.select("country", F.col("name").alias("other"), "form")
    # Planners judge this table by its size before the explode, so they would send all forms to every task.
    met = forms.hint("merge").join(others.hint("merge"), ["country", "form"]).where("name != other").select("country", "name", "other")
    return met.where(F.levenshtein("name", "other", 1) == 1).distinct()


def duplicate_accounts(dim_user: DataFrame) -> DataFrame:
    """user_id, person_id of every account that matches another; person_id is the person's smallest user_id.

    An account whose name or country is NULL or blank matches none.
    """
    people = dim_user.select(
        "user_id", plain(F.col("name")).alias("name"), plain(F.col("country")).alias("country"), (F.year("signup_date") - F.col("age")).alias("born")
    ).where("name != '' AND country != '' AND born IS NOT NULL")
    people = fixed(people.withColumn("who", F.to_json(F.struct("name", "country", "born"))))
    # Accounts that agree in all three are one node, however many there are.
    nodes = fixed(people.groupBy("who", "name", "country", "born").agg(F.min("user_id").alias("node"), F.count(F.lit(1)).alias("accounts")))
    # There can be as many nodes as accounts: too many to send to every task.
    nodes = nodes.hint("merge")
    names = nodes.select("country", "name").distinct()
    pairs = similar_names(names).union(names.select("country", "name", "name"))
    near_years = F.explode(F.array(*[F.col("born") + k for k in (-1, 0, 1)])).alias("born")
    asked = nodes.join(pairs.hint("merge"), ["country", "name"]).select("country", F.col("other").alias("name"), near_years, F.col("node").alias("other_node"))
    matches = asked.join(nodes, ["country", "name", "born"]).where("node != other_node").select("node", "other_node")
    groups = connected_groups(matches).withColumnRenamed("key", "node")
    found = nodes.join(groups.hint("merge"), "node", "left").where("accounts > 1 OR group_key IS NOT NULL")
    found = found.select("who", F.coalesce("group_key", "node").alias("person_id"))
    return dimension_join(people, found, "who", bound=nodes).select("user_id", "person_id")


DUPLICATE_ACCOUNTS_SQL = r"""
WITH RECURSIVE n AS (
  SELECT user_id, trim(regexp_replace(lower(strip_accents(name)), '[\s\x{A0}\x{2000}-\x{200A}\x{202F}\x{3000}]+', ' ', 'g')) AS name,
         trim(regexp_replace(lower(strip_accents(country)), '[\s\x{A0}\x{2000}-\x{200A}\x{202F}\x{3000}]+', ' ', 'g')) AS country,
         year(signup_date) - age AS born
  FROM dim_user
), e AS (
  SELECT a.user_id AS a, b.user_id AS b FROM n a JOIN n b
    ON a.country = b.country AND a.user_id != b.user_id AND abs(a.born - b.born) <= 1
   AND abs(length(a.name) - length(b.name)) <= 1 AND levenshtein(a.name, b.name) <= 1
  WHERE a.name != '' AND b.name != '' AND a.country != ''
), r AS (
  SELECT a AS user_id, a AS reached FROM e
  UNION SELECT r.user_id, e.b FROM r JOIN e ON e.a = r.reached
)
SELECT user_id, min(reached) AS person_id FROM r GROUP BY user_id
"""
