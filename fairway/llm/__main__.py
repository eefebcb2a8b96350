"""CLI entry point for this package: ``python -m fairway.llm [--save PATH] COMMAND DATA_DIR``."""

from fairway import cli
from fairway.llm import (
    chat,
    licenses,
    main_text,
    mixing,
    near_duplicates,
    quality,
    spelling,
    tokens,
    toxicity,
    vector_codes,
)

COMMANDS = {
    "main-texts": main_text.main_texts,
    "license-scan": licenses.license_scan,
    "quality-rules": quality.quality_rules,
    "quality-classifier": quality.quality_classifier,
    "toxicity-scores": toxicity.toxicity_scores,
    "text-near-duplicates": near_duplicates.text_near_duplicates,
    "embedding-near-duplicates": near_duplicates.embedding_near_duplicates,
    "source-mix": mixing.source_mix,
    "token-counts": tokens.token_counts,
    "packed-pieces": tokens.packed_pieces,
    "chat-texts": chat.chat_texts,
    "spelling-groups": spelling.spelling_groups,
    "vector-codes": vector_codes.vector_codes,
}

if __name__ == "__main__":
    cli.main(jobs=COMMANDS)
