"""How likely each wallet transaction is to be disputed.

Transactions are described by a few coarse traits, so all of them fall into a
bounded number of cells. One pass counts transactions and disputes in each cell;
the models are fitted to the counts and their estimates joined back, so only the
counting and that join grow with the feed.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import norm_upper
from eventlens.plans import feeds
from eventlens.plans.wallet import CREDIT_KINDS, DEBIT_KINDS

CHANNELS = ["UPI", "CARD", "NETBANKING", "WALLET"]
FOLDS = 4


def traits() -> dict[str, Column]:
    """Traits with few values each: channel, kind, hour of day (UTC) and size of the
    amount, in steps of a factor of two. Unknown and NULL values are traits too."""
    def known(column: str, names: list[str]) -> Column:
        value = norm_upper(column)
        return F.when(value.isin(names), value).otherwise("OTHER")

    hour = F.pmod(F.floor(F.unix_micros("txn_ts") / F.lit(3_600_000_000)), F.lit(24))
    size = F.when(F.col("amount") > 0, F.floor(F.log2("amount"))).when(F.col("amount") <= 0, -1)
    return {"channel": known("channel", CHANNELS), "kind": known("txn_type", [*CREDIT_KINDS, *DEBIT_KINDS]),
            "hour": F.coalesce(hour.cast("string"), F.lit("none")),
            "size": F.coalesce(size.cast("string"), F.lit("none"))}


def fold_risks(cells: DataFrame, names: list[str], fold: int) -> DataFrame:
    """The risk of each cell for transactions of ``fold``, learned from the others."""
    settled = cells.filter(F.col("fold") != fold).select(*names, F.inline(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("disputed").cast("double").alias("rows")),
        F.struct(F.lit(0.0).alias("label"), F.col("undisputed").cast("double").alias("rows"))))
    ).filter(F.col("rows") > 0)
    own = cells.filter(F.col("fold") == fold).select("fold", *names)
    disputed, total = settled.agg(F.sum(F.col("rows") * F.col("label")), F.sum("rows")).first()
    if not disputed or disputed == total:  # nothing to tell apart
        return own.withColumn("dispute_risk", F.lit(float(disputed / total if total else 0)))
    encoder = RFormula(formula=f"label ~ {' + '.join(names)}", labelCol="target", handleInvalid="keep").fit(settled)
    model = LogisticRegression(labelCol="target", weightCol="rows", regParam=1e-4).fit(encoder.transform(settled))
    return model.transform(encoder.transform(own)).select(
        "fold", *names, vector_to_array("probability")[1].alias("dispute_risk"))


def txn_dispute_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with its chance of being disputed, learned from settled ones.

    Transactions are dealt into folds, and each is judged by a model of the other
    folds, so its own outcome has no part in its score.
    """
    named, fold = traits(), F.pmod(F.xxhash64("txn_id"), F.lit(FOLDS)).cast("int")
    txns = feeds.wallet_txns(spark, data_dir, ["txn_ts", "amount", "txn_type", "channel", "disputed"]).select(
        "txn_id", "disputed", fold.alias("fold"), *[c.alias(n) for n, c in named.items()])
    keys = ["fold", *named]
    with feeds.cached(txns.groupBy(*keys).agg(F.count_if(F.col("disputed") == 1).alias("disputed"),
                                              F.count_if(F.col("disputed") == 0).alias("undisputed"))) as cells:
        rows = [r for i in range(FOLDS) for r in fold_risks(cells, list(named), i).collect()]
    risks = spark.createDataFrame(rows, f"fold int, {', '.join(f'{n} string' for n in named)}, dispute_risk double")
    return txns.join(F.broadcast(risks), keys).select("txn_id", "disputed", "dispute_risk")
