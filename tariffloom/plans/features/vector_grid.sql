SELECT vec_id,
       CASE WHEN len(embedding) = 64
            THEN [embedding[8 * r + 1:8 * r + 8] FOR r IN range(8)] END AS grid,
       CASE WHEN len(embedding) = 64 THEN embedding END AS flat
FROM embeddings
