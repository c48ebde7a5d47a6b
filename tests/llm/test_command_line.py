"""Test that the CLI exposes every built-in query as a subcommand with help text."""

import inspect

import pytest

from ridegauge.llm import queries
from ridegauge.llm.__main__ import parse_arguments


def test_every_query_has_a_subcommand():
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        signature = inspect.signature(query)
        required_params = [
            param.name
            for param in signature.parameters.values()
            if param.default is param.empty
        ]
        if (
            required_params == ["spark", "data_dir"]
            and signature.return_annotation is queries.DataFrame
        ):
            assert vars(parse_arguments([name, "in", "out"])) == {
                "query": query,
                "data": "in",
                "output": "out",
            }


def test_help_includes_query_description(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(["repeated_lines", "--help"])
    assert "runs of three lines" in " ".join(capsys.readouterr().out.split())
