SELECT competitor, token, count(*) AS occurrences FROM line_tokens GROUP BY ALL
