"""Every job gives one row per document, also on the sample tables that have nulls."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from cobasket.llm import jobs
from tests.llm.corpora import read_sample_rows

# Each job, and the columns of its result that may be null.
OPTIONAL_COLUMNS = {
    jobs.quality_verdicts: ["profile_lang", "class_distance", "word_distance"],
    jobs.quality_scores: [],
    jobs.predicted_languages: [],
    jobs.language_model_scores: [],
    jobs.simhash_groups: [],
    jobs.repeated_bytes_removed: [],
    jobs.repeated_passages_removed: [],
    jobs.benchmark_contamination: ["min_edits"],
    jobs.token_digests: [],
    jobs.shard_assignment: ["grown_shard"],
}


def test_no_document_is_lost_or_left_without_a_result(spark, data_root):
    folder = f"{data_root}/odd"
    if not Path(folder).is_dir():
        pytest.skip("the sample data has no folder 'odd', with nulls and repeated rows")
    ids = sorted(doc_id for doc_id, _ in read_sample_rows(spark, folder))

    def check(job) -> None:
        rows = job(spark, folder).drop(*OPTIONAL_COLUMNS[job]).collect()
        assert (
            sorted(row.doc_id for row in rows if None not in row) == ids
        ), job.__name__

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(check, OPTIONAL_COLUMNS))
