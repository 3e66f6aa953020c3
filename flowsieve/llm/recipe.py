"""Settings that the built-in queries and the pipeline apply on top of the operator defaults."""

from flowsieve.llm.mixing import Mixture
from flowsieve.llm.sharding import ShardingConfig
from flowsieve.llm.urls import ALLOW, BLOCK

# Hold out one in N documents from toxicity model training for evaluation.
HOLDOUT_MODULUS = 5

MIXTURE = Mixture(weights=(3, 1, 2), max_repeats=2)
MIX_BUDGET = 1.5

SHARDING = ShardingConfig(shards=40)

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

# Vectors whose id is divisible by QUERY_ID_DIVISOR are used as queries, with TOP_K matches each.
QUERY_ID_DIVISOR = 50
TOP_K = 5
