from itertools import count, repeat
from random import Random
from string import ascii_lowercase
from unittest import mock

import duckdb
import pytest

from gradatlas.operators import similarity
from gradatlas.operators.similarity import RARE_CHUNK, find_most_similar
from gradatlas.runtime.session import settings
from tests.support import make_arrow_table, assert_rows_equal, frame

BRUTE_FORCE_SQL = """
SELECT block, query, row_number() OVER (PARTITION BY block, query ORDER BY best DESC, id) AS place,
       id, best
FROM (SELECT block, query, id, max(1 - levenshtein(query, target) / longer) AS best
      FROM (SELECT *, greatest(length(query), length(target)) AS longer
            FROM queries JOIN targets USING (block))
      WHERE 5 * levenshtein(query, target) <= longer GROUP BY ALL)
QUALIFY place <= $count"""


def add_typos(random: Random, text: str) -> str:
    for _ in range(random.randrange(len(text) // 4 + 2)):
        place = random.randrange(len(text) + 1)
        inserted = random.choice(["", "a", "b", " "])
        text = text[:place] + inserted + text[place + random.randrange(2) :]
    return text or "a"


@pytest.mark.parametrize(
    ("count", "rare_chunk", "broadcast_limit"),
    [(1000, RARE_CHUNK, "10MB"), (3, 2, "10MB"), (3, 20, "-1")],
    ids=["every-similar-pair", "many-passes", "salted"],
)
def test_the_search_finds_what_trying_every_pair_finds(
    spark, count, rare_chunk, broadcast_limit
):
    random = Random(11)
    stems = [
        "".join(random.choices("abcd ", k=length)) for length in [*range(1, 45), 400]
    ]
    stems += [
        "".join(random.choices("xyz09", k=5)) + " community college" for _ in range(20)
    ]

    def texts():
        return [(random.randrange(2), add_typos(random, stem)) for stem in stems * 14]

    queries = make_arrow_table("block int, query string", texts())
    with_ids = [(*text, random.randrange(300)) for text in texts()]
    targets = make_arrow_table("block int, target string, id int", with_ids)
    with duckdb.connect() as database:
        database.register("queries", queries).register("targets", targets)
        expected = database.execute(BRUTE_FORCE_SQL, {"count": count}).fetchall()
    assert len(expected) > 1000

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        inputs = map(spark.createDataFrame, (queries, targets))
        assert_rows_equal(
            find_most_similar(*inputs, ["block"], count, rare_chunk), expected
        )


def test_the_joined_rows_of_a_crowded_town_grow_about_linearly(spark):
    def joined_rows(schools):
        random = Random(schools)
        names = [
            "".join(random.choices(ascii_lowercase, k=random.randint(6, 10)))
            + " community college"
            for _ in range(schools)
        ]
        queries = frame(
            spark, "block int, query string", [(1, "x" + name[1:]) for name in names]
        )
        targets = frame(
            spark, "block int, target string, id int", zip(repeat(1), names, count())
        )
        rows = []

        def counting(verify):
            return lambda joined, *rest: rows.append(joined.count()) or verify(
                joined, *rest
            )

        with mock.patch.multiple(
            similarity,
            _verified=counting(similarity._verified),
            _best_of_packs=counting(similarity._best_of_packs),
        ):
            found = find_most_similar(queries, targets, ["block"], 3)
        assert (
            found.filter("place = 1 and similarity > 0.95").count()
            == queries.distinct().count()
        )
        return sum(rows)

    few, many = joined_rows(600), joined_rows(2400)
    assert many < 5 * few and many < 30 * 2400


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_only_blocks_with_many_queries_and_many_targets_are_cut_into_pieces(
    spark, broadcast_limit
):
    random = Random(7)
    cut = set()
    with_pieces = similarity._with_pieces
    stems = ["".join(random.choices("abcd ", k=length)) for length in range(4, 24)]

    def texts(*sizes):
        blocks = (block for block, size in enumerate(sizes) for _ in range(size))
        return [(block, add_typos(random, random.choice(stems))) for block in blocks]

    def recording(rows, *rest, **named):
        cut.update(row.block for row in rows.select("block").distinct().collect())
        return with_pieces(rows, *rest, **named)

    queries = make_arrow_table(
        "block int, query string", texts(40, 600, 40, 600, 0, 40)
    )
    with_ids = [
        (*text, random.randrange(300)) for text in texts(40, 40, 600, 600, 600, 0)
    ]
    targets = make_arrow_table("block int, target string, id int", with_ids)
    with duckdb.connect() as database:
        database.register("queries", queries).register("targets", targets)
        expected = database.execute(BRUTE_FORCE_SQL, {"count": 3}).fetchall()
    assert {row[0] for row in expected} == {0, 1, 2, 3}

    limit = settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    with limit, mock.patch.object(similarity, "_with_pieces", recording):
        inputs = map(spark.createDataFrame, (queries, targets))
        assert_rows_equal(find_most_similar(*inputs, ["block"], 3), expected)
    assert cut == {3}
