-- Airport descriptions split into city, state and name.
WITH p AS (
  SELECT code, description AS d, split_part(description, ': ', 1) AS head,
         contains(description, ': ') AND contains(split_part(description, ': ', 1), ', ') AS regular
  FROM airport_lookup
)
SELECT code,
       CASE WHEN regular THEN trim(head[1:length(head) - length(string_split(head, ', ')[-1]) - 2], ' ') END AS City,
       CASE WHEN regular THEN trim(string_split(head, ', ')[-1], ' ') END AS State,
       CASE WHEN regular THEN trim(d[strpos(d, ': ') + 2:], ' ') END AS Name,
       COALESCE(regular, FALSE) AS Regular
FROM p
