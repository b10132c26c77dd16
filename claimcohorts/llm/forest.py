"""Random forest trained with Spark MLlib and evaluated as a single SQL expression."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimcohorts.sources.scratch import briefly_materialized

# A leaf vote (0 or 1) or a split (feature, threshold, left, right), where values <= threshold go left.
type Tree = int | tuple[str, float, Tree, Tree]

_NODE_PATTERN = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<threshold>\S+)\)|Predict: (?P<vote>[01])"
)


@dataclass(frozen=True)
class RandomForest:
    trees: tuple[Tree, ...]

    def vote_sql(self, features: str) -> str:
        """Return SQL for the fraction of trees that vote 1, given a SQL expression for the feature struct."""

        def to_sql(tree: Tree) -> str:
            if isinstance(tree, int):
                return str(tree)
            feature, threshold, left, right = tree
            return f"if({features}.{feature} <= {threshold!r}D, {to_sql(left)}, {to_sql(right)})"

        return f"({' + '.join(map(to_sql, self.trees))}) / {len(self.trees)}"


def fit_forest(
    examples: DataFrame, label: str, n_trees: int, max_depth: int, seed: int = 0
) -> RandomForest:
    """Fit a forest to a boolean ``label``, using all other columns as numeric features. Requires at least one row."""
    features = [name for name in examples.columns if name != label]
    with briefly_materialized(
        examples.withColumn(label, col(label).cast("double")), "examples"
    ) as train_df:
        if train_df.isEmpty():
            raise ValueError("a forest cannot be fitted without labelled examples")
        classifier = RandomForestClassifier(
            labelCol=label, numTrees=n_trees, maxDepth=max_depth, seed=seed
        )
        model = classifier.fit(
            VectorAssembler(
                inputCols=features, outputCol=classifier.getFeaturesCol()
            ).transform(train_df)
        )
    nodes = _NODE_PATTERN.finditer(model.toDebugString)
    return RandomForest(tuple(_parse_tree(nodes, features) for _ in range(n_trees)))


def _parse_tree(nodes: Iterator[re.Match], features: Sequence[str]) -> Tree:
    """Parse one tree from the model's debug string, which lists nodes depth first, left branch before right."""
    node = next(nodes)
    if node["vote"]:
        return int(node["vote"])
    left = _parse_tree(nodes, features)
    right = _parse_tree(nodes, features)
    return features[int(node["feature"])], float(node["threshold"]), left, right
