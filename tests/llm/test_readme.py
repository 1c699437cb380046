"""Check that the README example runs as written."""

import re
from pathlib import Path

import featureworks.llm
from featureworks.queries.tables import table


def test_readme_example_runs(spark, tiny_dir, tmp_path):
    readme = Path(featureworks.llm.__file__).with_name("README.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    namespace = {
        name: table(spark, tiny_dir, name) for name in ("documents", "benchmark")
    }
    namespace |= {"spark": spark, "output": f"{tmp_path}/tokens"}
    exec(example, namespace)
    assert namespace["some_tokens"].count() == 10
