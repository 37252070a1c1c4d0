WITH w AS (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines)
SELECT word, count(*) AS cnt FROM w WHERE word <> '' GROUP BY word
