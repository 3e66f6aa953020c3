"""Test that results are unaffected by input partitioning and task retries."""

import random
from collections import Counter

import pytest

from flowsieve.llm import recipe
from flowsieve.llm.decontamination import contamination_report
from flowsieve.llm.mixing import plan_mix
from flowsieve.llm.near_duplicates import similarity_classes
from flowsieve.llm.sharding import ShardingConfig, shard_documents
from flowsieve.llm.substrings import remove_repeated_passages
from tests.faults import inject_transient_failure
from tests.llm.corpora import make_documents, generate_words

PASSAGE = generate_words(random.Random(20), 60)


def against_the_passage(documents):
    items = [(0, " ".join(PASSAGE))]
    benchmark = documents.sparkSession.createDataFrame(
        items, "item_id long, text string"
    )
    return contamination_report(documents, benchmark)


OPERATORS = {
    "mixing": lambda documents: plan_mix(documents, recipe.MIXTURE, recipe.MIX_BUDGET),
    "substrings": lambda documents: remove_repeated_passages(documents).drop(
        "removed_spans"
    ),
    "near duplicates": similarity_classes,
    "decontamination": against_the_passage,
    "sharding": lambda documents: shard_documents(documents, ShardingConfig(shards=4)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_by_task_retries_and_repartitioning(spark, name):
    rng = random.Random(21)
    texts = [
        generate_words(rng, rng.randint(0, 40)) + PASSAGE * (n % 3 == 0)
        for n in range(150)
    ]
    documents = make_documents(spark, map(" ".join, texts))
    flaky_df = inject_transient_failure(documents.repartition(3, "text"))
    operator = OPERATORS[name]
    assert Counter(operator(flaky_df).collect()) == Counter(
        operator(documents).collect()
    )
