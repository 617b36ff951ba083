"""Token totals by source, language and tokenizer version, kept up to date by deltas.

A change carries the document's state before and after it, as change capture does: an
insert has no state before, a delete none after, a revised count both.  Each state is a
signed count, so totals are sums and never need the documents again.

``TokenLedger.apply`` adds one batch of changes.  Totals and the list of applied batches
are committed together, so a batch that is delivered again, or retried after a lost
job, counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changehouse.sources.store import VersionedTable

KEYS = ("source", "lang", "tokenizer")
STATE = "struct<source:string,lang:string,tokenizer:string,n_tokens:bigint>"
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def state(source: Column, lang: Column, tokenizer: Column, n_tokens: Column) -> Column:
    """One document's share in the totals."""
    return F.struct(
        source.cast("string").alias("source"),
        lang.cast("string").alias("lang"),
        tokenizer.cast("string").alias("tokenizer"),
        n_tokens.cast("long").alias("n_tokens"),
    )


def signed_totals(changes: DataFrame) -> DataFrame:
    """What a batch adds to the totals: each ``after`` counts once up, each ``before`` once down.

    Null keys are groups of their own; a null count adds a document without tokens; a
    change with neither state adds nothing.
    """
    sides = F.array(
        F.struct(F.lit(1).alias("sign"), F.col("after").cast(STATE).alias("s")),
        F.struct(F.lit(-1).alias("sign"), F.col("before").cast(STATE).alias("s")),
    )
    signed = changes.select(F.explode(sides).alias("x")).where("x.s is not null").select("x.sign", "x.s.*")
    return signed.groupBy(*KEYS).agg(
        F.sum("sign").cast("long").alias("documents"),
        F.sum(F.col("sign") * F.coalesce("n_tokens", F.lit(0))).cast("long").alias("tokens"),
    )


class TokenLedger:
    """The totals stored under ``path``, one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = VersionedTable(spark, path)

    def totals(self) -> DataFrame:
        """Current totals; groups without documents and tokens are left out."""
        rows = self.table.read("totals") if self.table.exists() else self.spark.createDataFrame([], TOTALS)
        return rows.where("documents != 0 or tokens != 0")

    def applied(self) -> DataFrame:
        """Ids of the batches that the totals hold."""
        return self.table.read("batches") if self.table.exists() else self.spark.createDataFrame([], "batch_id string")

    def apply(self, batch_id: str, changes: DataFrame) -> bool:
        """Add a batch of changes unless it was added before; tells whether it was new.

        ``changes`` has the structs ``before`` and ``after`` with the fields of ``state``,
        either of them null.
        """
        done = self.applied()
        if not done.where(F.col("batch_id") == batch_id).isEmpty():
            return False
        totals = self.totals().unionByName(signed_totals(changes)).groupBy(*KEYS)
        self.table.write(
            {
                "totals": totals.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")),
                "batches": done.union(self.spark.createDataFrame([(batch_id,)], "batch_id string")),
            }
        )
        return True
