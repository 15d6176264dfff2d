-- The substrate codes and what they stand for.
SELECT *
FROM (VALUES ('RZ', 'Raiz de árvore'), ('S', 'Solo'), ('TD', 'Tronco em decomposição'),
             ('TV', 'Tronco vivo'), ('A', 'Artificial')) AS legend(code, meaning)
