import pytest

from listingloom.llm.__main__ import main


def test_job_writes_output(spark, sample_dir, sample_texts, tmp_path):
    main(["document_fingerprints", sample_dir, str(tmp_path / "digests")])
    assert spark.read.parquet(str(tmp_path / "digests")).count() == len(sample_texts)


def test_rejects_unsupported_job_option(capsys):
    with pytest.raises(SystemExit):
        main(["url_verdicts", "in", "out", "--ledger-dir", "ledger"])
    assert "does not take --ledger-dir" in capsys.readouterr().err
