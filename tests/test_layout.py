"""The library's parts that stand on their own."""

import ast
from pathlib import Path

import martlake


def test_core_does_not_import_the_training_data_operators():
    root = Path(martlake.__file__).parent
    for file in root.rglob("*.py"):
        if file.relative_to(root).parts[0] == "llm":
            continue
        for node in ast.walk(ast.parse(file.read_text())):
            names = [a.name for a in node.names] if isinstance(node, ast.Import) else [node.module or ""] if isinstance(node, ast.ImportFrom) else []
            assert not any(n.startswith("martlake.llm") or n == "corpus_pipeline" for n in names), file
