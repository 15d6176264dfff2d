-- The stored occurrences with the names that their links lead to.
SELECT o.*, p.name AS phylum, f.name AS family, g.name AS genus, s.name AS epithet,
       s.infraspecific, a.name AS author
FROM stored_occurrences o
LEFT JOIN stored_taxa s ON s.taxon_rank = 'species' AND s.id = o.id_species
LEFT JOIN stored_taxa a ON a.taxon_rank = 'author' AND a.id = s.id_author
LEFT JOIN stored_taxa g ON g.taxon_rank = 'genus' AND g.id = s.id_parent
LEFT JOIN stored_taxa f ON f.taxon_rank = 'family' AND f.id = g.id_parent
LEFT JOIN stored_taxa p ON p.taxon_rank = 'phylum' AND p.id = f.id_parent
