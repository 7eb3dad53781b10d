"""Production settings shared by the named queries and the corpus pipeline."""

from pyspark.sql import DataFrame

from latewing.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix

TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
PIECE_MODEL = "piece_bpe_32k.model"

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SIZE_RATIO = 1.5
MAX_EPOCHS = 2


def production_mix(sizes: DataFrame) -> MixPlan:
    """Plan a training mix of 1.5x the corpus word count, with at most two epochs per source."""
    return plan_mix(
        sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS), MIX_SIZE_RATIO, MAX_EPOCHS
    )
