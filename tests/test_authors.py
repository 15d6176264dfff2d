from leafledger.plans.matching.taxonomy import classify_author_variants
from tests.support.tables import create_df, rows


def test_classifies_variants_against_most_common_spelling(spark):
    cases = {
        ("Vell.", "Vell"): "punctuation",
        ("(L.) Sm.", "L.Sm"): "punctuation",
        ("Kuhlmann", "Kuhlman"): "typo",
        ("Schott", "Schot."): "typo",
        ("Nees & Mart.", "Nees"): "incomplete",
        ("A.St.-Hil.", "Hil."): "incomplete",
        ("Willdenow", "Willd."): "incomplete",
        ("L.", "DC."): "conflict",
        ("L.", "Lam."): "conflict",
        ("L.", "L.f."): "conflict",
        ("Hook.", "Hook.f."): "conflict",
        ("Hook.f.", "Hook. f"): "punctuation",
        ("Hook.f. & Thomson", "Hook.f."): "incomplete",
        ("J.F.Gmel.", "Gmel."): "incomplete",
        ("(L.) DC.", "(DC.) L."): "conflict",
        ("Sm.", "Sw."): "conflict",
    }
    species = [("Inga", "sola", None, "L.", 1)]
    for n, (common, rare) in enumerate(cases):
        species += [("Inga", str(n), None, common, 2), ("Inga", str(n), None, rare, 1)]
    schema = "genus string, epithet string, infraspecific string, author string, n_rows bigint"
    result_df = classify_author_variants(create_df(spark, schema, species))
    variants = rows(result_df, "commonest_author", "author", "variant_class")
    assert {
        (common, rare): variant_class for common, rare, variant_class in variants
    } == cases
