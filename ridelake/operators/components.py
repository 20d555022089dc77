"""Connected components of graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of an undirected graph with the least vertex id of its component.

    ``edges`` has columns ``src`` and ``dst``; edges with a null end and loops are ignored.
    Returns ``vertex`` and ``label``.

    Every vertex points to its least neighbour, or to itself when none is less. These pointers
    form trees; they are doubled until each vertex points to its root, and every tree is then
    contracted to one vertex. This is repeated on the contracted graph until no edge is left,
    which at least halves the vertices each time. Joins on a label meet one row for it on one
    side, so a component that holds most vertices can be split over many tasks.
    """
    shared_dir(edges.sparkSession)
    left = _contracted(edges.select("src", "dst")).checkpoint()
    labels: DataFrame | None = None
    while not left.isEmpty():
        roots = _roots(left)
        labels = roots if labels is None else _follow(labels, roots).checkpoint()
        ends = left
        for end in ("src", "dst"):
            ends = ends.join(roots.select(F.col("vertex").alias(end), F.col("label").alias(f"{end}_root")), end)
        left = _contracted(ends.select(F.col("src_root").alias("src"), F.col("dst_root").alias("dst"))).checkpoint()
    if labels is None:
        return left.select(F.col("src").alias("vertex"), F.col("dst").alias("label"))
    return labels


def _contracted(edges: DataFrame) -> DataFrame:
    """Each edge once, from its lesser end to the greater, without loops."""
    return edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).distinct()


def _follow(labels: DataFrame, to: DataFrame) -> DataFrame:
    """Replace each label by the label that ``to`` gives it, if any."""
    step = to.select(F.col("vertex").alias("label"), F.col("label").alias("next"))
    return labels.join(step, "label", "left").select("vertex", F.coalesce("next", "label").alias("label"))


def _roots(edges: DataFrame) -> DataFrame:
    """The root of every vertex's tree of least neighbours."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    pointers = both.groupBy(F.col("src").alias("vertex")).agg(F.min("dst").alias("least")).select(
        "vertex", F.least("vertex", "least").alias("label")
    ).checkpoint()
    while True:
        jumped = _follow(pointers, pointers).checkpoint()
        # Once no pointer leads on, every label is its own.
        settled = jumped.join(
            pointers.where(F.col("vertex") != F.col("label")).select(F.col("vertex").alias("label")), "label", "left_semi"
        ).isEmpty()
        pointers = jumped
        if settled:
            return pointers
