import pytest
from hypothesis import HealthCheck, settings

from starsmelt.llm.queries import load_default_vocabulary

settings.register_profile(
    "steady",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")


@pytest.fixture(scope="session")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus(spark, folder):
    """Return the sample document texts, keyed and ordered by document ID."""
    return dict(
        spark.read.parquet(f"{folder}/documents.parquet")
        .select("doc_id", "text")
        .orderBy("doc_id")
        .collect()
    )


@pytest.fixture(scope="session")
def vocabulary():
    return load_default_vocabulary()
