"""A sample of documents that meets target shares of several properties at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.session import ensure_checkpoint_dir
from wayfarer.sources.tables import read_table

# Patterns of a document's form, the topic of a table that names none; the first
# that matches counts.
FORMS = {
    "table": r"\S \| \S",
    "notice": r"(?i)\b(licen[cs]ed?|copyright|all rights reserved)\b",
}
# Share of the tokens in a mixture without given targets.
KEPT_SHARE = 0.8
# The fit ends when no probability changes by more than this in a pass.
SETTLED = 1e-4


def text_form(text: Column) -> Column:
    """"table", "notice" or "prose"; null and empty texts are "prose"."""
    form = F.lit("prose")
    for name, pattern in reversed(FORMS.items()):
        form = F.when(F.coalesce(text, F.lit("")).rlike(pattern), name).otherwise(form)
    return form


def token_estimate(text: Column) -> Column:
    """A quarter of the bytes, at least 1: close to the tokens of common tokenizers."""
    return F.greatest(F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4), F.lit(1)).cast("double")


def fill(rows: DataFrame, within: list[str], held: str, wanted: str, total: Column) -> DataFrame:
    """Scale `wanted` so that it sums to `total` in each group and no row gets more than it holds.

    Rows that would get more are taken whole, and the others share what is left.
    `total` must not exceed what the group holds; all amounts must be above 0.
    """
    group = Window.partitionBy(*within)
    # Rows become whole in this order as the scale grows; the other columns settle ties.
    ties = [c for c in rows.columns if c not in (held, wanted)]
    first = group.orderBy(F.desc("_rate"), *ties).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_rate", F.col(wanted) / F.col(held)).select(
        "*",
        F.sum(held).over(first).alias("_held"),
        (F.sum(wanted).over(group) - F.sum(wanted).over(first)).alias("_others"),
    )
    # Whole if the group's sum does not pass the total at the scale that just fills the row.
    rows = rows.withColumn("_whole", F.col("_held") + F.col("_others") / F.col("_rate") <= total * (1 + 1e-9))
    left = total - F.sum(F.when(F.col("_whole"), F.col(held)).otherwise(0.0)).over(group)
    scale = left / F.sum(F.when(~F.col("_whole"), F.col(wanted))).over(group)
    rows = rows.withColumn("_scale", scale)
    filled = F.when(F.col("_whole"), F.col(held)).otherwise(F.least(F.col(wanted) * F.col("_scale"), F.col(held)))
    return rows.withColumn(wanted, filled).drop("_rate", "_held", "_others", "_whole", "_scale")


def mix(
    docs: DataFrame,
    properties: dict[str, Column],
    targets: dict[str, dict[str, float]] | None = None,
    evenness: float = 0.9,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 11,
    rounds: int = 12,
    share: float | None = None,
) -> DataFrame:
    """Give every document its probability in the mixture, and draw it or not.

    `properties` names what the mixture is balanced over.  `targets` may give a
    property's target shares by value; values it leaves out get none, so their
    documents are never drawn.  Without targets, a property's shares are its
    shares of the tokens raised to `evenness` (1 leaves them, 0 makes all equal).

    The mixture holds `share` of the tokens that may be drawn, KEPT_SHARE unless
    targets are given.  No document is repeated: a value that holds less than its
    target stays whole, and the others share the rest, so a rare value takes
    nothing from them.  Targets given without a `share` come first: the mixture is
    then as large as the scarcest of their values allows.

    Weights are fitted over the combinations of properties, never over documents:
    each pass fills the values of one property after another to their amounts, and
    passes repeat until the weights settle, `rounds` times at most.  A document is drawn when a seeded hash of its id
    falls below its probability, so a rerun draws the same ones.

    Null properties count as a value of their own; null and empty texts weigh one
    token; rows repeated with the same id are drawn together.

    Returns id, the properties, tokens, probability, kept.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    names = [f"property_{i}" for i in range(len(properties))]
    rows = docs.select(
        F.col(id_col).alias("id"),
        token_estimate(F.col(text_col)).alias("tokens"),
        *(F.coalesce(c.cast("string"), F.lit("(none)")).alias(n) for n, c in zip(names, properties.values())),
    ).checkpoint()
    cells = rows.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    given = {n: targets[p] for n, p in zip(names, properties) if targets and p in targets}
    for name, shares in given.items():
        cells = cells.filter(F.col(name).isin([value for value, wanted in shares.items() if wanted > 0]))
    cells = cells.checkpoint()
    values = {}
    for name in names:
        wanted = F.pow("tokens", F.lit(evenness))
        if name in given:
            wanted = F.create_map(*(F.lit(x) for item in given[name].items() for x in item))[F.col(name)].cast("double")
        values[name] = cells.groupBy(name).agg(F.sum("tokens").alias("tokens")).withColumn("wanted", wanted)
    total = cells.agg(F.sum("tokens")).first()[0] or 0.0
    if share is None and given:
        most = F.min(F.col("tokens") / F.col("wanted")) * F.sum("wanted")
        total = min(values[name].agg(most).first()[0] or 0.0 for name in given)
    else:
        total *= KEPT_SHARE if share is None else share
    fitted = cells.withColumn("weight", F.col("tokens"))
    for name, held in values.items():
        amounts = fill(held, [], "tokens", "wanted", F.lit(total)).select(name, F.col("wanted").alias(f"goal_{name}"))
        fitted = fitted.join(amounts, name)
    fitted = fitted.checkpoint()
    for _ in range(rounds):
        fitted = fitted.withColumn("before", F.col("weight"))
        for name in names:
            # Planning several fills at once takes far longer than running them.
            fitted = fill(fitted, [name], "tokens", "weight", F.col(f"goal_{name}")).checkpoint()
        if (fitted.agg(F.max(F.abs(F.col("weight") - F.col("before")) / F.col("tokens"))).first()[0] or 0.0) < SETTLED:
            break
    fitted = fitted.select(*names, (F.col("weight") / F.col("tokens")).alias("probability")).checkpoint()
    drawn = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("id")), 11) * F.lit(2.0**-53)).cast("double")
    probability = F.coalesce("probability", F.lit(0.0))
    return rows.join(fitted, names, "left").select(
        F.col("id").alias(id_col),
        *(F.col(n).alias(p) for n, p in zip(names, properties)),
        "tokens",
        probability.alias("probability"),
        (drawn < probability).alias("kept"),
    )


def balanced(docs: DataFrame) -> DataFrame:
    """Documents balanced over source, language and form of text."""
    properties = {"source": F.col("source"), "lang": F.col("lang"), "form": text_form(F.col("text"))}
    return mix(docs, properties)


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their probability in a balanced mixture, drawn or not."""
    return balanced(read_table(spark, root, "documents", ["doc_id", "text", "lang", "source"]))
