-- The text as JSON, unless it is none or repeats a key within an object.
SELECT CASE WHEN count(*) = count(DISTINCT (node.parent, node.key)) THEN TRY_CAST($value AS JSON) END
FROM json_tree(TRY_CAST($value AS JSON)) AS node
