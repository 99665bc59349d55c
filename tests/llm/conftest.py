import pytest

from rollkeep.llm.queries import read
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents


@pytest.fixture(scope="session")
def sample_docs(spark, sample_bucket):
    return read(spark, sample_bucket, "documents")


@pytest.fixture(scope="session")
def quality_labels(spark, sample_bucket):
    return dict(
        read(spark, sample_bucket, "labels").select("doc_id", "quality").collect()
    )


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, EDGE_CASE_DOCUMENTS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
