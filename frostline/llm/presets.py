"""Operator presets shared by the built-in queries and the corpus pipeline."""

from frostline.llm.mixing import Mixture
from frostline.llm.quality_rules import QualityRules
from frostline.llm.simhash import SimHash
from frostline.llm.vocabularies import PieceModel, RankFile, TokenizerFile

NEAR_DEDUP_SIMHASH = SimHash(shingle_words=3, max_distance=3)

# Allocate half of the tokens to the open web, and weight English twice as high as each other language.
MIXTURE = Mixture(
    domains={
        f"src{source_id}": "curated" if source_id < 15 else "forums"
        for source_id in range(10, 20)
    },
    domain_weights={"web": 0.5, "curated": 0.3, "forums": 0.2},
    language_weights={"en": 2},
    max_epochs=2,
)

END_OF_DOCUMENT = 2


def load_training_vocabulary(directory: str | None = None) -> RankFile:
    """Load the vocabulary used to encode the corpus and compute token budgets."""
    return RankFile.load("byte_bpe_50k.tiktoken", directory)


def load_training_tokenizer(directory: str | None = None) -> TokenizerFile:
    """Load the training vocabulary in the ``tokenizers`` library format."""
    return TokenizerFile.load("byte_bpe_50k.json", directory)


def quality_rules(directory: str | None = None) -> QualityRules:
    """Build quality rules with the vocabularies that the default thresholds are calibrated for."""
    return QualityRules(
        RankFile.load("byte_bpe_multi_50k.tiktoken", directory),
        PieceModel.load("piece_bpe_32k.model", directory),
    )
