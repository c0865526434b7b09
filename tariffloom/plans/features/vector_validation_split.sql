SELECT vec_id, row_number() OVER (ORDER BY vec_id) AS row_no,
       if(row_no <= 9 * count(*) OVER () // 10, 'train', 'validation') AS split_name
FROM embeddings
