import duckdb
import pytest

DOC_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """A documents table from a list of texts, or of (doc_id, text) pairs."""

    def make(texts, lang="en", source="web"):
        pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        rows = [(i, t, lang, source, len(t) if t is not None else None) for i, t in pairs]
        return spark.createDataFrame(rows, DOC_COLUMNS)

    return make


@pytest.fixture(scope="session")
def corpus_duck(data_dir):
    con = duckdb.connect()
    for t in ("documents", "embeddings"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
