-- The tree of every tagged row, found by following shared tags one step at a time.
-- needs: tagged_rows
WITH RECURSIVE carried AS (
    SELECT *
    FROM (SELECT source, $position,
                 unnest([if(registration_status = 'azul', 'B' || split_part(tag, ' ', 3), NULL),
                         'Y' || regexp_extract(lower(squeezed), 'rbrv ?([0-9]+)', 1)]) AS tag
          FROM tagged_rows)
    WHERE regexp_matches(tag, '[1-9]')
), links AS MATERIALIZED (
    SELECT DISTINCT a.tag AS one, b.tag AS other FROM carried a JOIN carried b USING (source, $position)
), reached(tag, member) AS (
    FROM links UNION SELECT tag, other FROM reached JOIN links ON one = member
), trees AS (
    SELECT DISTINCT source, $position, tree_tag, n_tags
    FROM carried
    JOIN (SELECT tag, min(member) AS tree_tag, count(*) AS n_tags FROM reached GROUP BY tag) USING (tag)
)
SELECT source, $position, tree_tag, count(*) OVER (PARTITION BY tree_tag) AS n_rows, n_tags FROM trees
