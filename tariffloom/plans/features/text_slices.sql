SELECT doc_id, nullif(characters[-1], '') AS last_char, characters[4] AS fourth_char,
       array_to_string(characters[1:-1:2], '') AS every_second,
       array_to_string(list_reverse(characters), '') AS reversed_text
FROM (SELECT doc_id, string_split(text, '') AS characters FROM documents)
