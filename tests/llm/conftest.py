import pytest


@pytest.fixture(autouse=True)
def few_tasks(two_partitions: None) -> None:
    """Use two shuffle partitions for all tests in this package, since their inputs are small."""
