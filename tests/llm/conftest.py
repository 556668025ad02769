import pytest

from tests.llm.corpus import generate_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def corpora(data_root, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": str(data_root / "sf0.01"),
        "odd": write_corpus(
            tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("none"), {}),
    }
