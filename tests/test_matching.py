"""Test fuzzy name matching against brute-force pairwise comparison and held-out links."""

from __future__ import annotations

import itertools
import random
import re
import string
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedlake.operators import similarity
from feedlake.operators.similarity import (
    find_similar_pairs_by_ngrams,
    edit_distance_join,
)
from feedlake.plans.matching.learned import TRAINING_CUTOFF, learn_team_links
from feedlake.plans.matching.names import approx_duplicate_teams
from feedlake.scratch import materialize
from tests.support import (
    START,
    to_multiset,
    executed_plan,
    make_df,
    run_sql,
    to_tuples,
    write_tables,
    written_plans,
)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[j - 1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def brute_force_similar_pairs(names: dict[str, str]) -> dict[tuple[str, str], float]:
    trigrams = {
        key: {name[i : i + 3] for i in range(len(name) - 2)}
        for key, name in names.items()
        if len(name) >= 3
    }
    jaccard_scores = {
        (a, b): len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
        for a, b in itertools.combinations(sorted(trigrams), 2)
    }
    return {pair: score for pair, score in jaccard_scores.items() if score >= 0.7}


def misspell(word: str, rng: random.Random, alphabet: str, num_edits: int) -> str:
    for _ in range(num_edits):
        position = rng.randint(0, len(word))
        word = (
            word[:position]
            + rng.choice(["", rng.choice(alphabet)])
            + word[position + rng.randint(0, 1) :]
        )
    return word


def make_strings(spark, values):
    return make_df(spark, "value string", [(value,) for value in values])


@pytest.mark.parametrize(
    "prefix, crowded_block", [("", 100), ("", 2), ("sportingclubde" * 3, 3)]
)
def test_edit_distance_join_finds_all_pairs_within_two_edits(
    spark, prefix, crowded_block
):
    rng, alphabet = random.Random(5), "abé𝒵"
    indexed_words = sorted(
        {
            prefix + "".join(rng.choices(alphabet, k=rng.randint(0, 19)))
            for _ in range(70)
        }
    )
    probes = {
        misspell(word, rng, alphabet, rng.randint(0, 4))
        for word in indexed_words
        for _ in range(2)
    }
    candidate_pairs = [
        (a, b) for a in probes for b in indexed_words if abs(len(a) - len(b)) <= 2
    ]
    expected = [
        (a, b, distance)
        for a, b in candidate_pairs
        if (distance := edit_distance(a, b)) <= 2
    ]
    assert to_multiset(
        edit_distance_join(
            make_strings(spark, probes),
            make_strings(spark, indexed_words),
            crowded_block,
        )
    ) == to_multiset(expected)


def test_edit_distance_join_does_not_truncate_long_names(spark):
    name = "".join(random.Random(1).choices(string.ascii_lowercase, k=2000))
    near_match = "1" + name[:-1]
    non_match = name[:-3] + "123"
    assert to_tuples(
        edit_distance_join(
            make_strings(spark, [near_match, non_match]), make_strings(spark, [name])
        )
    ) == [(near_match, name, 2)]


def test_edit_distance_join_does_not_broadcast_probe_blocks(spark):
    names = [f"alder{n}town" for n in range(3000)]
    matches_df = edit_distance_join(
        materialize(make_strings(spark, ["alder77twn"])), make_strings(spark, names)
    )
    distances = {name: edit_distance("alder77twn", name) for name in names}
    assert to_multiset(matches_df) == to_multiset(
        ("alder77twn", name, distance)
        for name, distance in distances.items()
        if distance <= 2
    )
    assert not re.search("BroadcastHashJoin .* Inner", executed_plan(matches_df))


def test_ngram_matching_handles_common_words_regardless_of_block_splitting(spark):
    rng = random.Random(2)
    letters = string.ascii_lowercase
    towns = ["".join(rng.choices(letters, k=12)) for _ in range(150)]
    names = {
        f"{spelling}athleticclub"
        for town in towns
        for spelling in (town, misspell(town, rng, letters, 2))
    }
    expected = brute_force_similar_pairs({name: name for name in names})
    actual = to_tuples(find_similar_pairs_by_ngrams(make_strings(spark, names)))
    assert to_multiset(
        find_similar_pairs_by_ngrams(make_strings(spark, names), pairs_per_task=150)
    ) == to_multiset(actual)
    assert all(expected[a, b] == score for a, b, score in actual)
    assert len(set(actual)) == len(actual) >= 0.95 * len(expected) > 50


def test_splitting_oversized_blocks_reduces_candidates_without_losing_matches(
    spark, monkeypatch
):
    rng = random.Random(3)
    letters = string.ascii_lowercase
    towns = ["".join(rng.choices(letters, k=8)) for _ in range(800)]
    names = {
        f"{spelling}athleticclub"
        for town in towns
        for spelling in (town, misspell(town, rng, letters, 1))
    }
    # Distinct strings with identical n-gram sets form a block that cannot be split.
    names |= {"ab" * count for count in range(2, 40)}
    original_join = similarity.many_to_many_join
    joined_dfs = []
    monkeypatch.setattr(
        similarity,
        "many_to_many_join",
        lambda *args, **kwargs: joined_dfs.append(original_join(*args, **kwargs))
        or joined_dfs[-1],
    )
    unsplit_pairs, split_pairs = (
        to_multiset(
            find_similar_pairs_by_ngrams(make_strings(spark, names), crowded_band=size)
        )
        for size in (len(names), 30)
    )
    assert split_pairs == unsplit_pairs and len(unsplit_pairs) > 1000
    assert joined_dfs[1].count() < joined_dfs[0].count() / 4


@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_approx_duplicate_teams_has_high_recall_and_no_false_positives(
    spark, sample_dir, messy_dir, tables
):
    data_dir = messy_dir if tables == "messy" else sample_dir("sf0.01")
    team_names_sql = """
        SELECT team_id, min(team_name) FROM raw_teams
        WHERE team_id NOT IN ('', 'None') AND team_name NOT IN ('', 'None')
        GROUP BY ALL
    """
    names = dict(to_tuples(run_sql(team_names_sql, data_dir)))
    expected = brute_force_similar_pairs(
        {
            team_id: "".join(c for c in name.lower() if c.isalpha() or c.isdecimal())
            for team_id, name in names.items()
        }
    )
    rows = to_tuples(approx_duplicate_teams(spark, data_dir))
    actual = {(a, b): score for a, b, score in rows}
    assert actual.items() <= expected.items()
    assert {pair for pair, score in expected.items() if score == 1} <= actual.keys()
    assert len(rows) == len(actual) >= 0.9 * len(expected) > 0


def test_predicted_links_match_held_out_links_without_leakage(
    spark, sample_dir, tmp_path
):
    data_dir = sample_dir("sf0.01")
    predicted_links = {
        row.p1_team_id: row.p2_team_id
        for row in learn_team_links(spark, data_dir).collect()
    }
    held_out_links_sql = f"""
        SELECT p1_team_id, list(p2_team_id) FROM team_crosswalk SEMI JOIN raw_teams ON team_id = p2_team_id
        WHERE linked_at >= '{TRAINING_CUTOFF}' AND p2_team_id NOT IN ('', 'None')
        GROUP BY ALL
    """
    hits = [
        predicted_links[team_id] in linked_ids
        for team_id, linked_ids in to_tuples(run_sql(held_out_links_sql, data_dir))
        if team_id in predicted_links
    ]
    assert sum(hits) >= 0.85 * len(hits) > 100

    tables = {
        name: pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
        for name in ("season_standings", "raw_teams", "team_crosswalk")
    }
    tables["team_crosswalk"] = [
        link for link in tables["team_crosswalk"] if link["linked_at"] < TRAINING_CUTOFF
    ]
    assert {
        row.p1_team_id: row.p2_team_id
        for row in learn_team_links(spark, write_tables(tmp_path, **tables)).collect()
    } == predicted_links


def test_returns_one_row_per_unlinked_team_in_messy_tables(spark, messy_dir):
    unlinked_teams_sql = f"""
        SELECT DISTINCT team_id FROM season_standings
        ANTI JOIN team_crosswalk
            ON p1_team_id = team_id AND p2_team_id NOT IN ('', 'None') AND linked_at < '{TRAINING_CUTOFF}'
        WHERE team_id IS NOT NULL AND team_name NOT IN ('', 'None')
    """
    rows = learn_team_links(spark, messy_dir).collect()
    assert to_multiset((row.p1_team_id,) for row in rows) == to_multiset(
        run_sql(unlinked_teams_sql, messy_dir)
    )
    assert all(
        row.confidence is None if row.p2_team_id is None else 0 <= row.confidence <= 1
        for row in rows
    )


def test_matches_names_without_usable_training_links(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        season_standings=[
            (1, 1, "ÁLDER TOWN", 0, 0, 2022, 1),
            (2, 2, "Quite Unlike", 0, 0, 2022, 1),
            (3, 3, "!", 0, 0, 2022, 1),
        ],
        raw_teams=[("2", "Alder Town", "", ""), ("3", "?", "", "")],
        team_crosswalk=[(2, "2", START)],
    )
    assert to_multiset(learn_team_links(spark, data_dir)) == to_multiset(
        [(1, "2", 1.0), (2, None, None), (3, None, None)]
    )


@pytest.mark.parametrize(
    "others",
    [[], [f"{town} Club" for town in "ABCDEFG"], ["Alder", "Town", "Alder Rovers"]],
)
def test_matches_name_with_one_extra_word_regardless_of_other_teams(
    spark, tmp_path, others
):
    data_dir = write_tables(
        tmp_path,
        season_standings=[(1, 1, "Alder Town", 0, 0, 2022, 1)],
        raw_teams=[
            (str(i), name, "", "")
            for i, name in enumerate(["Alder Town Club", *others])
        ],
    )
    assert learn_team_links(spark, data_dir).first().p2_team_id == "0"


def test_candidate_generation_does_not_broadcast_exploded_names(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        season_standings=[(1, 1, "Alder Town", 0, 0, 2022, 1)],
        raw_teams=[("2", "Alder Towns", "", "")],
    )
    with written_plans() as plans:
        assert learn_team_links(spark, data_dir).first().p2_team_id == "2"
    join_strategies = re.findall(
        r"(\w+Join) \[(?:block|key_1)#.* Inner", "\n".join(plans)
    )
    assert join_strategies and "BroadcastHashJoin" not in join_strategies
