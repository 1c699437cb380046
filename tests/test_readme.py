"""Tests that the README examples run as written."""

import re
from pathlib import Path

from featureworks.queries.tables import table


def test_readme_examples_run(spark, tiny_dir, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    namespace = {
        "accounts": table(spark, tiny_dir, "examples"),
        "ratings": table(spark, tiny_dir, "ratings"),
        "output": str(tmp_path),
    }
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    for df_name in (
        "features",
        "predictions",
        "rows_per_user",
        "pieces_per_movie",
        "unseen",
    ):
        assert not namespace[df_name].isEmpty()
