-- The genera that are filed under several families.
-- needs: build_taxonomy, taxon_mentions
WITH entries AS (
    SELECT name AS genus, count(*) AS n_entries, max(id) AS id_genus,
           first(parent_name ORDER BY id DESC) AS linked_family
    FROM build_taxonomy WHERE taxon_rank = 'genus' GROUP BY name HAVING count(*) > 1
), majorities AS (
    SELECT genus, family AS majority_family,
           (sum(count(*)) OVER (PARTITION BY genus))::BIGINT AS n_rows, count(*) AS n_majority
    FROM taxon_mentions GROUP BY genus, family
    QUALIFY row_number() OVER (PARTITION BY genus ORDER BY count(family) DESC, family) = 1
)
SELECT *, linked_family IS DISTINCT FROM majority_family AS mislinked
FROM entries JOIN majorities USING (genus)
