from tests.builders import make_df, values
from tests.llm.corpus import documents
from trialhouse.llm.cli import main
from trialhouse.llm.inputs import SCHEMAS
from trialhouse.llm.token_files import read_token_files


def test_command_outputs_can_be_read_back(spark, tmp_path, vocabulary, plain_ids):
    documents([(1, "Words.", "en")]).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(SCHEMAS["pages"], [(1, None, "<p>")]).write.parquet(f"{tmp_path}/pages")
    (tmp_path / "tokenizer.json").write_text(vocabulary.definition, "utf-8")
    for command in (
        "write-tokens ~/documents.parquet ~/tokens --tokenizer ~/tokenizer.json --end-id 1",
        "write-warc ~/pages ~/archives --gzip",
        "read-warc ~/archives ~/records",
        "document_languages ~ ~/languages",
    ):
        main([arg.replace("~", str(tmp_path)) for arg in command.split()])
    assert values(read_token_files(spark, f"{tmp_path}/tokens"), "ids") == [
        plain_ids("Words.")
    ]
    assert values(spark.read.parquet(f"{tmp_path}/records"), "payload") == [b"<p>"]
    assert values(spark.read.parquet(f"{tmp_path}/languages"), "lang_pred") == ["en"]
