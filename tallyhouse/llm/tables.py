"""Schema definitions for the corpus tables."""

from tallyhouse.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)

LABELS = Table("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})

EMBEDDINGS = Table("embeddings", {"vec_id": "bigint", "embedding": "array<double>"})

CONVERSATIONS = Table(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)
