import pytest

from tablework.cli import main
from tablework.llm import commands
from tests.helpers import rows
from tests.llm.samples import DOC_SCHEMA, PAGE_SCHEMA


def test_stores_and_retrieves_tokens(
    spark, frame, tmp_path, capsys, tokenizer_path, plain_ids
):
    docs_path = f"{tmp_path}/docs"
    store_path = f"{tmp_path}/store"
    frame(DOC_SCHEMA, [(3, "Some text.")]).write.parquet(docs_path)
    main(["store-tokens", docs_path, store_path, tokenizer_path, "0"], spark, commands)
    main(["get-tokens", store_path, "3"], spark, commands)
    assert capsys.readouterr().out.endswith(f"{[*plain_ids('Some text.'), 0]}\n")
    with pytest.raises(SystemExit, match="no document 4"):
        main(["get-tokens", store_path, "4"], spark, commands)


def test_filter_urls_reads_rules_from_command_line(spark, frame, tmp_path):
    pages_path = f"{tmp_path}/pages"
    output_path = f"{tmp_path}/verdicts"
    frame(
        PAGE_SCHEMA, [(1, "http://a.net", ""), (2, "http://a.net/b/c", "")]
    ).write.parquet(pages_path)
    options = ["--block", "A.net", "--allow", "a.net/b/", "--output", output_path]
    main(["filter-urls", pages_path, *options], spark, commands)
    verdicts = rows(spark.read.parquet(output_path), "rule", "verdict")
    assert verdicts == [("a.net", "block"), ("a.net/b/", "allow")]
