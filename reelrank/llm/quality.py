"""Text quality as a sparse ensemble of rules over text statistics.

1. Statistics such as the share of capitals or of repeated words are plain column
   expressions.
2. A random forest is grown on a bounded sample of labelled texts. Every path from a
   root to a node is a rule: a conjunction of comparisons.
3. A logistic regression with a lasso penalty weighs the rules; most weights become 0.
4. The rules that are left are compiled into one column expression, which scores any
   number of texts in a single scan without a shuffle.

Null and empty texts have all statistics 0 and are scored like any other. Repeated rows
get the same score. If the sample holds a single class or nothing, every text gets that
class's share (0.5 for an empty sample).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.stored import stored

# Labelled texts that a model is fitted on at most, picked by a hash of their id.
SAMPLE_ROWS = 20_000
TREES = 24
DEPTH = 3
LASSO = 0.001


def statistics(text: Column) -> dict[str, Column]:
    """Figures on a text that is not null."""
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    lines = F.split(text, "\n")
    n_words, chars = F.greatest(F.size(words), F.lit(1)), F.greatest(F.length(text), F.lit(1))
    return {
        "chars": F.length(text).cast("double"),
        "word_length": F.length(text) / n_words,
        "distinct_words": F.size(F.array_distinct(words)) / n_words,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}")) / chars,
        "digits": F.regexp_count(text, F.lit(r"[0-9]")) / chars,
        "signs": F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,]")) / chars,
        "stops": F.regexp_count(text, F.lit(r"[.,]")) / n_words,
        "lines": F.size(lines) / n_words,
    }


@dataclass
class Rules:
    """Weighted conjunctions; a condition is (statistic, is at most, threshold)."""

    bias: float
    weights: list[tuple[float, tuple]] = field(default_factory=list)

    def score(self) -> Column:
        """Probability of label 1, over columns named like the statistics."""
        total = F.lit(self.bias)
        for weight, rule in self.weights:
            total = total + F.when(holds(rule), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple) -> Column:
    test = F.lit(True)
    for name, at_most, threshold in rule:
        test = test & (F.col(name) <= threshold if at_most else F.col(name) > threshold)
    return test


def paths(node, names: list[str], so_far: tuple = ()) -> list[tuple]:
    """All rules of a tree, one for each node below its root."""
    found = [so_far] if so_far else []
    if node.subtreeDepth():
        split = node.split()
        name, threshold = names[split.featureIndex()], split.threshold()
        for child, at_most in ((node.leftChild(), True), (node.rightChild(), False)):
            found += paths(child, names, (*so_far, (name, at_most, threshold)))
    return found


def with_statistics(docs: DataFrame, text_col: str, keep: list[str]) -> tuple[DataFrame, list[str]]:
    """Columns ``keep`` and the statistics of the text, and the names of the latter."""
    figures = statistics(F.coalesce(F.col(text_col), F.lit("")))
    return docs.select(*keep, *(c.alias(f"_{name}") for name, c in figures.items())), [f"_{n}" for n in figures]


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
        text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> Rules:
    """Learn from the texts whose ids are in ``labels``; ``label_col`` holds 0 or 1."""
    picked = (labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("double").alias("_label"))
              .orderBy(F.xxhash64(id_col), id_col).limit(sample_rows))
    known = docs.select(id_col, text_col).join(F.broadcast(picked), id_col)
    rows, names = with_statistics(known, text_col, ["_label"])
    rows = stored(rows, "quality_sample").coalesce(4)
    n, ones = rows.agg(F.count("*"), F.coalesce(F.sum("_label"), F.lit(0.0))).first()
    if ones in (0, n):
        return Rules(0.0 if not n else 20.0 if ones else -20.0)
    features = VectorAssembler(inputCols=names, outputCol="_features").transform(rows)
    forest = RandomForestClassifier(labelCol="_label", featuresCol="_features", numTrees=TREES, maxDepth=DEPTH,
                                    featureSubsetStrategy="onethird", seed=7).fit(features)
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in paths(tree._java_obj.rootNode(), names)))
    tested = rows.select("_label", F.array(*(holds(r).cast("double") for r in rules)).alias("_rules"))
    model = LogisticRegression(labelCol="_label", featuresCol="_features", elasticNetParam=1.0, regParam=LASSO,
                               standardization=False, maxIter=60).fit(
        tested.select("_label", array_to_vector("_rules").alias("_features")))
    weights = [(float(w), r) for w, r in zip(model.coefficients.toArray(), rules) if w]
    return Rules(float(model.intercept), weights)


def score(docs: DataFrame, rules: Rules, keep: list[str], text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Columns ``keep`` and ``score_col``, the probability that a text has label 1."""
    rows, _ = with_statistics(docs, text_col, keep)
    return rows.select(*keep, rules.score().alias(score_col))
