"""Train a name-matching model on the manual crosswalk links and propose the missing links.

Blocking pairs two names if they are equal apart from spaces and one word, if they are within edit
distance 2, or if one contains the other's rarest word. The first two rules are independent of the rest
of the data. A logistic regression scores the candidate pairs. Its features include which words appear
in only one name and how rare they are, so it learns that an extra "FC" is irrelevant while "II"
indicates a different team.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions import text, times
from feedlake.operators.frames import max_row_per_key, union_all
from feedlake.operators.joins import lookup, many_to_many_join
from feedlake.operators.similarity import MAX_EDITS, grams, jaccard, edit_distance_join
from feedlake.plans.cleaning import get_named_teams, get_latest_links
from feedlake.scratch import materialize
from feedlake.session import run_concurrently
from feedlake.sources.tables import load_tables

TRAINING_CUTOFF = datetime(2023, 4, 1)

NUM_WORD_FEATURES = 1024
REG_PARAM = 0.0001


def learn_team_links(
    spark: SparkSession,
    data_dir: str,
    *,
    training_ends: datetime = TRAINING_CUTOFF,
    least_confidence: float = 0.1,
) -> DataFrame:
    """Propose a provider 2 match, with a confidence score, for each provider 1 team unlinked at the cutoff.

    Links created at or after ``training_ends`` are held out, so they can be used to evaluate the proposals.
    """
    seasons, teams, crosswalk = load_tables(
        spark, data_dir, "season_standings", "raw_teams", "team_crosswalk"
    )
    training_links = crosswalk.filter(F.col("linked_at") < times.moment(training_ends))
    return propose_links(seasons, teams, training_links, least_confidence)


def propose_links(
    p1_teams: DataFrame,
    p2_teams: DataFrame,
    crosswalk: DataFrame,
    least_confidence: float,
) -> DataFrame:
    """Return the best match for each named provider 1 team not linked in ``crosswalk``, or nulls if none qualifies."""
    p1_names, p2_names, links = run_concurrently(
        crosswalk.sparkSession,
        lambda: materialize(_normalize_names(p1_teams).toDF("p1_team_id", "name_1")),
        lambda: materialize(_normalize_names(p2_teams).toDF("p2_team_id", "name_2")),
        lambda: materialize(get_latest_links(crosswalk)),
    )
    candidates = _generate_candidate_pairs(
        p1_names.select("name_1").distinct(), p2_names.select("name_2").distinct()
    )
    pairs = materialize(_build_pair_features(candidates), "pairs")
    scored = _score_pairs(
        pairs, _build_training_examples(pairs, p1_names, p2_names, links)
    ).filter(F.col("confidence") >= least_confidence)

    # Matching uses only names, so break ties between teams with the same name by preferring an unlinked one.
    linked_p2_ids = (
        links.select("p2_team_id").distinct().withColumn("taken", F.lit(True))
    )
    p2_candidates = lookup(p2_names, linked_p2_ids, ["p2_team_id"], "left").withColumn(
        "free", F.col("taken").isNull()
    )
    p2_candidates = max_row_per_key(p2_candidates, ["name_2"], ["free", "p2_team_id"])
    order_cols = ["confidence", "free", "p2_team_id"]
    best_matches = max_row_per_key(
        lookup(scored, p2_candidates, ["name_2"]), ["name_1"], order_cols
    )

    unlinked = lookup(p1_names, links, ["p1_team_id"], "left_anti")
    proposals = max_row_per_key(
        lookup(unlinked, best_matches, ["name_1"], "left"), ["p1_team_id"], order_cols
    )
    return proposals.select("p1_team_id", "p2_team_id", "confidence")


def _normalize_names(teams: DataFrame) -> DataFrame:
    return (
        get_named_teams(teams)
        .distinct()
        .select("team_id", text.plain_words("team_name"))
        .distinct()
    )


def _split_words(col_name: str) -> Column:
    return F.split(col_name, " ")


def _generate_candidate_pairs(names_1: DataFrame, names_2: DataFrame) -> DataFrame:
    """Return candidate name pairs with each name's ``rarities``: (rarity, word) structs, rarest first."""
    all_names = union_all(
        df.toDF("name").withColumn("side", F.lit(n))
        for n, df in ((1, names_1), (2, names_2))
    )
    words = all_names.filter("name <> ''").withColumn(
        "word", F.explode(F.array_distinct(_split_words("name")))
    )
    word_rarity = words.groupBy("word").agg(
        (1 / F.log(F.count("*") + 1)).alias("rarity")
    )
    ranked_words = F.sort_array(
        F.collect_list(F.struct("rarity", "word")), asc=False
    ).alias("rarities")
    names = (
        lookup(words, word_rarity, ["word"], "left")
        .groupBy("side", "name")
        .agg(ranked_words)
    )
    names = materialize(
        names.withColumn("letters", F.replace("name", F.lit(" "))), "names"
    )
    p1_names, p2_names = (names.filter(F.col("side") == side) for side in (1, 2))

    blocking_keys = F.array("letters", F.col("rarities")[0]["word"])
    leave_one_out_keys = F.transform(
        _split_words("name"),
        lambda word: F.concat_ws("", F.array_remove(_split_words("name"), word)),
    )
    expanded_keys = F.array_distinct(
        F.concat(F.array("letters"), _split_words("name"), leave_one_out_keys)
    )

    def join_on_keys(keys_1: Column, keys_2: Column) -> DataFrame:
        left = p1_names.select("name", F.explode(keys_1)).toDF("name_1", "key_1")
        right = p2_names.select("name", F.explode(keys_2)).toDF("name_2", "key_2")
        # Hint a sort-merge join to prevent a broadcast: both sides are several times larger than Spark estimates.
        return many_to_many_join(left, right.hint("merge"), "key_1", "key_2")

    def join_on_edit_distance() -> DataFrame:
        fuzzy_matches = edit_distance_join(
            p1_names.select("letters").distinct(), p2_names.select("letters").distinct()
        )
        with_p1_names = lookup(
            fuzzy_matches,
            p1_names.select("letters", "name").toDF("probe", "name_1"),
            ["probe"],
        )
        return lookup(
            with_p1_names,
            p2_names.select("letters", "name").toDF("indexed", "name_2"),
            ["indexed"],
        )

    tasks = (
        lambda: join_on_keys(blocking_keys, expanded_keys),
        lambda: join_on_keys(expanded_keys, blocking_keys),
        join_on_edit_distance,
    )
    pairs = union_all(
        df.select("name_1", "name_2")
        for df in run_concurrently(names.sparkSession, *tasks)
    ).distinct()
    for n, side_df in ((1, p1_names), (2, p2_names)):
        pairs = lookup(
            pairs,
            side_df.select("name", "rarities").toDF(f"name_{n}", f"rarities_{n}"),
            [f"name_{n}"],
            "left",
        )
    return pairs


def _build_pair_features(pairs: DataFrame) -> DataFrame:
    words_1 = F.col("rarities_1")
    words_2 = F.col("rarities_2")
    unmatched_1 = F.array_except(words_1, words_2)
    unmatched_2 = F.array_except(words_2, words_1)
    compact_names = [F.replace(name, F.lit(" ")) for name in ("name_1", "name_2")]
    distances = {
        "name": F.levenshtein(*compact_names, MAX_EDITS),
        "rarest": F.levenshtein(words_1[0]["word"], words_2[0]["word"], MAX_EDITS),
    }

    def sum_rarities(words: Column) -> Column:
        return F.aggregate(
            words["rarity"], F.lit(0.0), lambda total, rarity: total + rarity
        )

    return pairs.select(
        "name_1",
        "name_2",
        F.concat(
            F.transform(unmatched_1["word"], lambda w: F.concat(F.lit("+"), w)),
            unmatched_2["word"],
        ).alias("odd_words"),
        *[
            (distances[key] == n).cast("double").alias(f"{key}_edits_{n}")
            for key in distances
            for n in range(MAX_EDITS + 1)
        ],
        F.coalesce(jaccard(grams("name_1"), grams("name_2")), F.lit(0.0)).alias(
            "gram_share"
        ),
        (sum_rarities(unmatched_1) / sum_rarities(words_1)).alias("added_share"),
        (sum_rarities(unmatched_2) / sum_rarities(words_2)).alias("dropped_share"),
    )


def _build_training_examples(
    pairs: DataFrame, p1_names: DataFrame, p2_names: DataFrame, links: DataFrame
) -> DataFrame:
    """Label the candidate pairs of linked teams: 1 if ``name_2`` belongs to the linked provider 2 team, else 0."""
    linked = lookup(p1_names, links, ["p1_team_id"]).withColumnRenamed(
        "name_1", "linked_name"
    )
    candidates = many_to_many_join(
        pairs.select("name_1", "name_2"), linked, "name_1", "linked_name"
    )
    labelled = lookup(
        candidates,
        p2_names.withColumn("label", F.lit(1.0)),
        ["p2_team_id", "name_2"],
        "left",
    )
    labels = labelled.groupBy("name_1", "name_2").agg(
        F.coalesce(F.max("label"), F.lit(0.0)).alias("label")
    )
    return materialize(pairs.join(labels, ["name_1", "name_2"]), "examples")


def _score_pairs(pairs: DataFrame, train_df: DataFrame) -> DataFrame:
    """Fit a logistic regression and return each name pair's match probability as ``confidence``.

    Falls back to n-gram Jaccard similarity if the training data does not contain both classes.
    """
    if train_df.select("label").distinct().count() < 2:
        return pairs.select("name_1", "name_2", F.col("gram_share").alias("confidence"))
    numeric_cols = [name for name, dtype in pairs.dtypes if dtype == "double"]
    hasher = HashingTF(
        inputCol="odd_words",
        outputCol="word_flags",
        numFeatures=NUM_WORD_FEATURES,
        binary=True,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "word_flags"], outputCol="features"
    )
    classifier = LogisticRegression(
        regParam=REG_PARAM, standardization=False, maxIter=30, tol=1e-4
    )
    model = classifier.fit(assembler.transform(hasher.transform(train_df)))
    scored = model.transform(assembler.transform(hasher.transform(pairs)))
    return scored.select(
        "name_1", "name_2", vector_to_array("probability")[1].alias("confidence")
    )
