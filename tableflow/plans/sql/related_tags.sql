-- Tags that questions carry together, each question and tag counted once.
WITH carried AS (
  SELECT DISTINCT Id, lower(regexp_replace(Tag, '^\s+|\s+$', '', 'g')) AS tag
  FROM post_tags
  WHERE Id IN (SELECT Id FROM questions) AND regexp_matches(Tag, '\S')
), uses AS (
  SELECT tag, count(*) AS n FROM carried GROUP BY tag
), shared AS (
  SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both
  FROM carried a JOIN carried b ON a.Id = b.Id AND a.tag < b.tag
  GROUP BY ALL
)
SELECT tag_a, tag_b, n_both, n_both / (ua.n + ub.n - n_both) AS overlap
FROM shared JOIN uses ua ON ua.tag = tag_a JOIN uses ub ON ub.tag = tag_b
