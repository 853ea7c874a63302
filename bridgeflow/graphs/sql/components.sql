-- The caller defines `links` (a, b). Every node that has no smaller neighbour floods its component.
WITH RECURSIVE both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(node, origin) AS (
    SELECT a, a FROM both_ways GROUP BY a HAVING a <= coalesce(min(b), a)
    UNION
    SELECT b, origin FROM reach JOIN both_ways ON a = node WHERE b > origin
)
SELECT node, min(origin) AS component FROM reach GROUP BY node
