"""Hard negative mining for contrastive training: find rows of another label that score nearly as high as a positive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geoloom.functions.sql import double
from geoloom.llm.score_index import ScoreIndex
from geoloom.operators.tables import aggregate
from geoloom.session import materialize

_UNBOUNDED_SCORE = 2**62


def mine_hard_negatives(
    embeddings: DataFrame,
    anchor_filter: str = "true",
    num_positives: int = 5,
    num_negatives: int = 3,
    score_pct_range: tuple[int, int] = (50, 95),
    scale: float = 256,
) -> DataFrame:
    """Mine triplets by exact search over rows with a bigint ``vec_id``, an ``embedding`` and a ``label``.

    Each component x is quantised to floor(scale * x). Rows are scored by their inner product with the anchor and
    ranked in descending order, with ties broken by id. ``anchor_filter`` is a SQL predicate on ``vec_id``. An anchor's
    positives are the top ``num_positives`` rows with the same label and a different id. Each positive's negatives are
    the top ``num_negatives`` rows with a different label whose score is within ``score_pct_range`` percent of the
    positive's, bounds included, so a positive with a score below zero has none. Returns ``anchor_id``,
    ``positive_id``, a 1-based ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label, embedding or component, or with a non-finite component, are excluded. Shorter
    embeddings are zero-padded. Duplicate rows count once, distinct rows that share an id count separately, and other
    columns are ignored. Empty input produces an empty result.
    """
    is_finite = "forall(embedding, x -> abs(x) < double('Infinity'))"
    valid_rows = embeddings.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite}"
    )
    quantise_expr = (
        f"transform(embedding, x -> floor({double(scale)} * double(x))) AS vector"
    )
    index = ScoreIndex(
        valid_rows.selectExpr(
            "bigint(vec_id) AS id", "xxhash64(label) AS label", quantise_expr
        )
    )

    anchors = (
        index.rows.selectExpr("*", "id AS vec_id").filter(anchor_filter).distinct()
    )
    anchors = materialize(
        anchors.selectExpr("*", "monotonically_increasing_id() AS query")
    )
    positive_queries = anchors.selectExpr(
        "*",
        f"array(-{_UNBOUNDED_SCORE}L) AS floors",
        f"array({_UNBOUNDED_SCORE}L) AS ceilings",
    )
    positives = index.search(positive_queries, num_positives, same_label=True)
    collect_expr = "sort_array(collect_list(struct(rank, id, score))) AS found"
    anchor_positives = anchors.join(
        aggregate(positives, ["query"], collect_expr), "query"
    )

    min_score, max_score = (
        f"CAST(positive.score AS decimal(20)) * {pct} / 100" for pct in score_pct_range
    )
    negative_queries = anchor_positives.selectExpr(
        "*",
        f"transform(found, positive -> bigint(ceil({min_score}))) AS floors",
        f"transform(found, positive -> bigint(floor({max_score}))) AS ceilings",
    )
    negatives = index.search(negative_queries, num_negatives, same_label=False)
    return negatives.join(
        anchor_positives.select("query", "vec_id", "found"), "query"
    ).selectExpr(
        "vec_id AS anchor_id",
        "found[int(window)].id AS positive_id",
        "rank",
        "id AS negative_id",
        "found[int(window)].score AS positive_score",
        "score AS negative_score",
    )
