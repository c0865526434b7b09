SELECT vec_id, [element::DOUBLE / 255 FOR element IN embedding] AS scaled FROM embeddings
