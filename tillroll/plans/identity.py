"""Customer accounts that probably belong to the same person.

Two accounts are compared field by field, and every agreement counts by how
unlikely it is between strangers: sharing a rare family name says more than
sharing a common one. The evidence is counted in bits (each halves the chance of
a coincidence) and must outweigh the number of pairs among all customers. So the
same rule works for a thousand customers and for a hundred million, where two
people of one name in one town are nothing unusual.

Only accounts that agree in one name, in half of the other, and in the city or in
the name part of the e-mail address are compared at all. A misspelling spares
one half of a name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import email_key, strip_blanks
from tillroll.jobs.storage import frozen
from tillroll.operators.groups import linked_groups
from tillroll.sources.tables import Tables, as_tables

ACCENTS = ("àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ", "aaaaaaceeeeiiiinoooooouuuuyy")
#: Bits beyond the number of customers: about one wrong link in 500 customers.
MARGIN = 8.0
#: A misspelled name counts this much less, a different one against the link.
MISSPELLED, DIFFERENT, MOVED = 3.0, 8.0, 1.0
FIELDS = ("given", "family", "city", "mail", "local")


def _plain(name: str) -> Column:
    """Letters only, in lower case and without accents; null if none is left."""
    return F.nullif(F.regexp_replace(F.translate(F.lower(F.col(name)), *ACCENTS), r"[^\p{L}]", ""), F.lit(""))


def _accounts(customers: DataFrame) -> DataFrame:
    """Comparable fields of every customer, each with its bits: the logarithm of
    how rare the value is. A missing value has none."""
    mail = F.nullif(email_key("email"), F.lit(""))
    rows = frozen(customers.select(
        "customer_id", _plain("first_name").alias("given"), _plain("last_name").alias("family"),
        F.nullif(F.lower(strip_blanks("city")), F.lit("")).alias("city"), mail.alias("mail"), F.substring_index(mail, "@", 1).alias("local"),
    ))
    total = rows.count()
    for field in FIELDS:
        counts = rows.groupBy(field).agg(F.count(F.lit(1)).alias("_n")).where(F.col(field).isNotNull())
        bits = F.coalesce(F.log2(F.lit(float(total)) / F.col("_n")), F.lit(0.0))
        rows = rows.join(counts, field, "left").withColumn(f"{field}_bits", bits).drop("_n")
    return frozen(rows.withColumn("needed", F.log2(F.lit(float(max(total, 1)))) + MARGIN))


def _name_evidence(field: str) -> Column:
    a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
    bits = F.least(f"a.{field}_bits", f"b.{field}_bits")
    edits = F.when(F.least(F.length(a), F.length(b)) >= 8, 2).otherwise(1)
    near = (F.least(F.length(a), F.length(b)) >= 5) & (F.levenshtein(a, b) <= edits)
    return F.when(a == b, bits).when(near, bits - MISSPELLED).when(a.isNotNull() & b.isNotNull(), -DIFFERENT).otherwise(0.0)


def _evidence() -> Column:
    """Bits that speak for two accounts being one person's."""
    same_city = F.when(F.col("a.city") == F.col("b.city"), F.col("a.city_bits")).when(F.col("a.city") != F.col("b.city"), -MOVED).otherwise(0.0)
    # Addresses often hold the name, which has been counted already.
    address = F.when(F.col("a.mail") == F.col("b.mail"), F.greatest(F.col("a.mail_bits") - MISSPELLED, F.lit(0.0))).when(
        F.col("a.local") == F.col("b.local"), F.col("a.local_bits") / 2).otherwise(0.0)
    return _name_evidence("given") + _name_evidence("family") + same_city + address


def _meeting_keys() -> Column:
    """Values under which accounts meet: a city or address, one whole name and
    the first or last half of the other."""
    keys = []
    for place in ("city", "local"):
        for whole, other in (("given", "family"), ("family", "given")):
            half = F.floor(F.length(other) / 2).cast("int")
            for end, part in (("<", F.substring(F.col(other), F.lit(1), half)), (">", F.right(F.col(other), half))):
                keys.append(F.concat(F.lit(f"{place} {whole} {end} "), F.col(place), F.lit("|"), F.col(whole), F.lit("|"), part))
    return F.explode(F.array_compact(F.array(*keys)))


def account_links(customers: DataFrame) -> DataFrame:
    """``(a, b, evidence)`` for accounts ``a < b`` that are probably one person's."""
    accounts = _accounts(customers)
    # Nobody can gain more than by agreeing in everything.
    most = F.col("given_bits") + F.col("family_bits") + F.col("city_bits") + F.greatest("mail_bits", "local_bits")
    met = accounts.where(most >= F.col("needed")).select("customer_id", _meeting_keys().alias("key"))
    pairs = met.alias("x").join(met.alias("y"), "key").where("x.customer_id < y.customer_id")
    pairs = pairs.select(F.col("x.customer_id").alias("left"), F.col("y.customer_id").alias("right")).distinct()
    both = pairs.join(accounts.alias("a"), F.col("left") == F.col("a.customer_id")).join(accounts.alias("b"), F.col("right") == F.col("b.customer_id"))
    scored = both.select(F.col("left").alias("a"), F.col("right").alias("b"), F.round(_evidence(), 2).alias("evidence"), F.col("a.needed").alias("needed"))
    return scored.where("evidence >= needed").select("a", "b", "evidence")


def duplicate_customers(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Accounts that share a person with others: one row each, with ``person_id``
    (the smallest customer id of the group), ``accounts`` (the group's size) and
    ``evidence`` (bits of the account's strongest link).

    Accounts of a household stay apart: their given names differ.
    """
    links = frozen(account_links(as_tables(spark, source).customers))
    groups = linked_groups(links)
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("accounts"))
    strongest = links.select(F.explode(F.array("a", "b")).alias("node"), "evidence").groupBy("node").agg(F.max("evidence").alias("evidence"))
    return groups.join(sizes, "group").join(strongest, "node").select(F.col("node").alias("customer_id"), F.col("group").alias("person_id"), "accounts", "evidence")
