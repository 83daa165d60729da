"""Match each reply to its parent message using the hashes of the sentences it quotes.

The result is equivalent to comparing every quotation with every earlier message. Two fast paths
resolve the quotations whose best match is provable, and a candidate search handles the rest.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobility_mart.operators.skew import lookup_join
from mobility_mart.operators.sliced_window import apply_sliced_window
from mobility_mart.session import shuffle_partitions
from mobility_mart.sources.scratch import ScratchWorkspace

_MATCH_COLUMNS = ["place", "level", "total", "parent", "matched"]


def find_replies(
    sentences: DataFrame,
    is_hot: Column,
    n_messages: int,
    min_match_ratio: float,
    workspace: ScratchWorkspace,
) -> DataFrame:
    """Return the send-order position of each reply (``place``) and of its ``parent``.

    ``sentences`` contains the ``passages_and_wholes`` output for the message at each ``place``.
    """
    slice_size = n_messages // (4 * shuffle_partitions(sentences.sparkSession)) + 1
    slice_id = F.floor(F.col("place") / slice_size)
    is_unresolved = F.col("parent").isNull() & (
        F.col("traced") / F.col("total") >= min_match_ratio
    )
    quotations, metrics = workspace.measure(
        _build_quotations(sentences, F.when(is_hot, slice_id)),
        n_open=F.count_if(is_unresolved),
    )
    exact_matches = quotations.filter(F.col("parent").isNotNull())
    matches = exact_matches.withColumn("matched", F.col("total")).select(_MATCH_COLUMNS)
    if metrics.n_open:
        originals = sentences.filter((F.col("level") == 0) & (F.col("characters") > 0))
        originals = workspace.store(
            originals.select(F.col("place").alias("parent"), "passage")
        )
        proposals = workspace.store(
            _propose_parents(quotations.filter(is_unresolved), originals)
        )
        is_full_match = F.col("matched") == F.col("traced")
        search_matches = _search_best_matches(
            proposals.filter(~is_full_match),
            originals,
            min_match_ratio,
            slice_id,
            workspace,
        )
        matches = matches.union(
            proposals.filter(is_full_match).select(_MATCH_COLUMNS)
        ).union(search_matches)
    valid_matches = matches.filter(F.col("matched") / F.col("total") >= min_match_ratio)
    return valid_matches.groupBy("place").agg(
        F.min_by("parent", "level").alias("parent")
    )


def _build_quotations(sentences: DataFrame, slice_id: Column) -> DataFrame:
    """Count each quotation's ``total`` characters and those ``traced`` to any earlier message.

    ``parent`` is the latest earlier message consisting of exactly these sentences. If there is
    none, ``known`` lists the traced sentences, rarest first. Quotations are matched to originals
    with an as-of join, so a sentence shared by many messages causes no join fan-out.
    """
    windowed = apply_sliced_window(
        sentences.withColumn("is_own", F.col("level") == 0),
        ["passage"],
        ["place", "is_own"],
        slice_id,
        running_total={"n_holders": F.col("is_own").cast("long")},
        previous={"latest": F.when(F.col("is_own"), F.col("place"))},
    )
    is_full_text = F.col("characters") == 0
    is_traced = ~is_full_text & F.col("latest").isNotNull()
    full_text_hash = F.when(is_full_text, F.col("passage"))
    # A multi-row message can quote several texts, in which case none of them is an exact match.
    parent = F.when(
        F.min(full_text_hash) == F.max(full_text_hash),
        F.max(F.when(is_full_text, F.col("latest"))),
    )
    sentence = F.when(
        is_traced, F.struct("n_holders", "passage", "characters", "latest")
    )
    by_quotation = windowed.filter(~F.col("is_own")).groupBy("place", "level")
    return by_quotation.agg(
        F.sum("characters").alias("total"),
        F.sum(F.when(is_traced, F.col("characters"))).alias("traced"),
        parent.alias("parent"),
        F.when(parent.isNull(), F.sort_array(F.collect_list(sentence))).alias("known"),
    )


def _propose_parents(quotations: DataFrame, originals: DataFrame) -> DataFrame:
    """Propose the latest message containing the rarest sentence as each quotation's ``parent``.

    ``matched`` counts the matching characters. A proposal containing every traced sentence is
    optimal: no message scores higher, and no later one ties it.
    """
    proposals = quotations.withColumn("parent", F.get("known", 0)["latest"])
    quoted_sentences = proposals.select("place", "level", "parent", F.inline("known"))
    matched_sentences = lookup_join(
        quoted_sentences, originals, ["parent", "passage"], "left_semi"
    )
    scores = matched_sentences.groupBy("place", "level").agg(
        F.sum("characters").alias("matched")
    )
    return proposals.join(scores, ["place", "level"])


def _search_best_matches(
    proposals: DataFrame,
    originals: DataFrame,
    min_match_ratio: float,
    slice_id: Column,
    workspace: ScratchWorkspace,
) -> DataFrame:
    """Find the best match among messages that could tie the proposal and meet ``min_match_ratio``.

    Candidates are pruned by prefix filtering: a message can match at most its rarest quoted
    sentence plus all more frequent ones, so sentences whose upper bound is too low generate no
    candidates. Quotations with the same traced sentences (the same ``wording``) share one search.
    """
    sentences = F.sort_array(
        F.transform("known", lambda s: s.dropFields("n_holders", "latest"))
    )
    quotations = proposals.withColumns(
        {"sentences": sentences, "wording": F.xxhash64(sentences)}
    )
    frequency_desc = [F.desc("n_holders"), F.desc("passage")]
    upper_bound = F.sum("characters").over(
        Window.partitionBy("place", "level").orderBy(*frequency_desc)
    )
    probes = quotations.select(
        *_MATCH_COLUMNS, "wording", F.inline("known")
    ).withColumn("reach", upper_bound)
    probes = probes.filter(F.col("reach") >= F.col("matched"))
    probes = probes.filter(F.col("reach") / F.col("total") >= min_match_ratio)
    probes = workspace.store(probes.select("wording", "passage").distinct())

    candidates = workspace.store(
        lookup_join(originals, probes, ["passage"]).drop("passage").distinct()
    )
    wordings = workspace.store(quotations.select("wording", "sentences").distinct())
    quoted_sentences = lookup_join(candidates, wordings, ["wording"])
    quoted_sentences = quoted_sentences.select(
        "wording", "parent", F.inline("sentences")
    )
    matched_sentences = quoted_sentences.join(
        originals, ["parent", "passage"], "left_semi"
    )
    scores = matched_sentences.groupBy("wording", "parent").agg(
        F.sum("characters").alias("matched")
    )
    return _select_best_earlier_match(quotations, workspace.store(scores), slice_id)


def _select_best_earlier_match(
    quotations: DataFrame, scores: DataFrame, slice_id: Column
) -> DataFrame:
    """Select each quotation's best match using a sliced running maximum of its wording's scores."""
    candidate_rows = scores.select(
        "wording",
        F.col("parent").alias("place"),
        F.struct("matched", "parent").alias("merit"),
    )
    quotation_rows = quotations.select("wording", "place", "level", "total")
    combined = quotation_rows.unionByName(
        candidate_rows, allowMissingColumns=True
    ).withColumn("slice", slice_id)
    slice_window = Window.partitionBy("wording").orderBy("slice")
    prior_max = F.max(F.max("merit")).over(
        slice_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_max_by_slice = combined.groupBy("wording", "slice").agg(
        prior_max.alias("carried")
    )
    # A quotation's merit is null, so it sorts before the candidate row for its own message.
    local_max = F.max("merit").over(
        Window.partitionBy("wording", "slice").orderBy("place", "merit")
    )
    combined = combined.withColumn("local", local_max).filter(F.col("merit").isNull())
    best = F.greatest("local", "carried")
    best_columns = {"parent": best["parent"], "matched": best["matched"]}
    return (
        combined.join(prior_max_by_slice, ["wording", "slice"])
        .withColumns(best_columns)
        .select(_MATCH_COLUMNS)
    )
