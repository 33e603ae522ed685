"""The filter stages on made-up rows whose ids are null or repeat."""

import numpy as np
import pytest

import corpus_pipeline
from tessera.llm import token_shards
from tests.llm.test_operators import prose

SCHEMA = "doc_id long, text string, source string"
PASSAGE = prose(900, 15)


def kept(stage, spark, root, rows):
    docs = spark.createDataFrame([(i, text, "s") for i, text in rows], SCHEMA)
    return sorted((r.doc_id or 0, r.text) for r in stage(spark, docs, str(root)).collect())


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Labels and a benchmark; the made-up word "zorg" is what makes a document toxic."""
    root = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100, 400)], "doc_id long, toxic int").write.parquet(str(root / "labels.parquet"))
    spark.createDataFrame([("a", PASSAGE)], "item_id string, text string").write.parquet(str(root / "benchmark.parquet"))
    return root


def test_toxic_rows_go_alone(spark, root):
    trained = [(i, prose(i, 12) + (" zorg" if i % 4 == 0 else "")) for i in range(100, 400)]
    clean = [(None, prose(1, 12)), (7, prose(2, 12))]
    toxic = [(None, prose(3, 12) + " zorg"), (7, prose(4, 12) + " zorg")]
    got = kept(corpus_pipeline.drop_toxic, spark, root, trained + clean + toxic)
    assert [r for r in got if r[0] < 100] == sorted((i or 0, t) for i, t in clean)


def test_contaminated_rows_go_alone(spark, root):
    clean = [(None, prose(1, 30)), (7, prose(2, 30)), (8, None)]
    found = [(None, prose(3, 9) + " " + PASSAGE), (7, PASSAGE)]
    assert kept(corpus_pipeline.drop_contaminated, spark, root, clean + found) == [(0, clean[0][1]), (7, clean[1][1]), (8, None)]


def test_one_near_duplicate_stays(spark, root):
    one, two, three = prose(1, 60), prose(2, 60), prose(3, 60)
    rows = [(None, one), (None, one + " more"), (7, two), (7, two), (7, three), (9, three), (5, three + " more"), (None, prose(4, 60))]
    got = kept(corpus_pipeline.drop_near_duplicates, spark, root, rows)
    assert len(got) == 4 and {(7, two), (5, three + " more"), (0, prose(4, 60))} < set(got)


def test_clashing_columns_and_empty_tables_pass_through(spark, root):
    """Made-up columns named like those that the stages use inside."""
    extra = {"size": "a", "_row": "b", "row": "c", "_copy": "d", "document": "e", "copies": "f"}
    docs = spark.createDataFrame([(i, prose(i, 40), "s", *extra.values()) for i in range(12)],
                                 f"{SCHEMA}, {', '.join(f'{name} string' for name in extra)}")
    for stage in [stage for _, stage in corpus_pipeline.STAGES[:-1]]:
        got = stage(spark, docs, str(root))
        assert got.columns == docs.columns and sorted(map(tuple, got.collect())) == sorted(map(tuple, docs.collect()))
        assert stage(spark, docs.filter("false"), str(root)).collect() == []


def test_whole_run(spark, root, tmp_path):
    """Toxic, copied and contaminated documents are gone; the others' tokens can be read back from the shards."""
    tables = tmp_path / "tables"
    for name in ("labels", "benchmark"):
        spark.read.parquet(str(root / f"{name}.parquet")).write.parquet(str(tables / f"{name}.parquet"))
    rows = [(i, prose(i, 12) + (" zorg" if i % 4 == 0 else ""), "s") for i in range(100, 400)]
    rows += [(1, prose(1, 60), "s"), (2, prose(1, 60) + " more", "s"), (3, prose(3, 9) + " " + PASSAGE, "s"), (4, None, "s")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tables / "documents.parquet"))
    got = corpus_pipeline.run(spark, str(tables)).collect()
    assert sorted(r.doc_id for r in got) == [1, 4, *(i for i in range(100, 400) if i % 4)]
    places = {r.doc_id: r for r in got}
    sequences = list(token_shards.read_sequences(places[1].folder))
    tokens = np.concatenate([sequences[n] for n in places[1].slots])[places[1].offset:][:places[1].n_tokens]
    assert token_shards.Encoder().encoding.decode(tokens[:-1].tolist()) == prose(1, 60)
