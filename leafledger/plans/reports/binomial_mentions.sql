-- Every bryophyte, citation and specimen row that names both a genus and an epithet.
-- needs: taxon_mentions
SELECT source, $position, genus || ' ' || epithet AS binomial
FROM taxon_mentions WHERE genus IS NOT NULL AND epithet IS NOT NULL
