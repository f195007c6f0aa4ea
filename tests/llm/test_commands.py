from random import Random

import pyarrow as pa
import pytest

from millrace.cli.main import build_parser, parse, run
from millrace.llm.commands import COMMANDS
from tests.llm.support import DOCUMENTS_SCHEMA, prose, write_table
from tests.llm.test_language_id import SYLLABLES


def test_every_command_prints_help(capsys):
    parser = build_parser(COMMANDS)
    for command in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([command, "--help"])
        assert command in capsys.readouterr().out


@pytest.mark.parametrize(
    ("learn", "apply", "is_right"),
    [
        ("learn-languages", "identify-languages", "lang_pred = lang"),
        ("learn-toxicity", "score-toxicity", "round(score) = toxic"),
    ],
)
def test_inference_command_uses_saved_model(
    spark, tmp_path, at, learn, apply, is_right
):
    languages = enumerate(["aa", "cc"] * 20)
    rows = [
        (doc_id, prose(Random(doc_id), 40, SYLLABLES[lang]), lang, int(lang == "cc"))
        for doc_id, lang in languages
    ]
    write_table(
        tmp_path,
        "docs",
        rows,
        pa.schema([*DOCUMENTS_SCHEMA, ("lang", pa.string()), ("toxic", pa.int32())]),
    )
    common_args = ["--docs", at("docs.parquet"), "--model-uri", at("model")]
    label_args = ["--labels", at("docs.parquet")] if learn == "learn-toxicity" else []

    run(spark, parse([learn, *common_args, *label_args], COMMANDS))
    run(spark, parse([apply, *common_args, "--output", at("judged")], COMMANDS))
    assert spark.read.parquet(at("judged")).filter(is_right).count() == len(rows)
