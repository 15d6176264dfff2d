from functools import partial

from pyspark.sql import functions as F

from leafledger.model.columns import SPECIES_KEY
from leafledger.operators import names, tags
from tests.support.tables import create_df, apply_to_cells, rows


def parse_name_cases(spark, cases):
    transform = partial(names.parse_taxon_names, column="cell")
    parsed = apply_to_cells(
        spark,
        cases,
        transform,
        "parse_status",
        *SPECIES_KEY,
        "identification_qualifier",
    )
    return {
        cell: "|".join(part or "" for part in parts) for cell, parts in parsed.items()
    }


def test_whitespace_normalization_is_idempotent(spark):
    cases = {
        " Inga\xa0 vera ( L. ) K. - É. -M.": "Inga vera (L.) K.-É.-M.",
        "a - b 1. - c": "a - b 1. - c",
    }
    cases |= {normalized: normalized for normalized in cases.values()}

    def transform(df):
        return df.withColumn("out", names.normalize_name_text("cell"))

    assert apply_to_cells(spark, cases, transform, "out") == cases


def test_parses_well_formed_names(spark):
    cases = {
        "Cedrela fissilis Vell.": "ok|Cedrela|fissilis||Vell.|",
        "Cedrela cf fissilis": "ok|Cedrela|fissilis|||cf.",
        "Inga aff. vera subsp. affinis (DC.) Penn.": "ok|Inga|vera|subsp. affinis|(DC.) Penn.|aff.",
        "Inga vera (L.) Sm. var. vera": "ok|Inga|vera|var. vera|(L.) Sm.|",
        "Ceiba speciosa": "ok|Ceiba|speciosa|||",
        "Citrus": "genus_only|Citrus||||",
        "Citrus sp.": "genus_only|Citrus||||",
        "MORFO-ESPÉCIE 12": "morphospecies|||||",
    }
    assert parse_name_cases(spark, cases) == cases


def test_unparseable_names_have_no_parts(spark):
    cases = dict.fromkeys(
        [None, " ", "???", "sem identificação", "Ipê Roxo"], "unparseable|||||"
    )
    assert parse_name_cases(spark, cases) == cases


def test_parser_does_not_check_botanical_validity(spark):
    cases = {
        "Citrus sp. 1": "ok|Citrus|sp||. 1|",
        "Inga cf.": "ok|Inga|cf||.|",
        "Citrus × limon": "ok|Citrus|×||limon|",
        "Hibiscus rosa-sinensis L.": "ok|Hibiscus|rosa||-sinensis L.|",
        "Ficus microcarpa L. f. var. nitida": "ok|Ficus|microcarpa|f. var|. nitida|",
        "Árvore grande na plataforma alta": "ok|Árvore|grande||na plataforma alta|",
    }
    assert parse_name_cases(spark, cases) == cases


def test_long_note_is_not_truncated(spark):
    note = "com flor " * 30_000 + "fim"
    assert parse_name_cases(spark, [f"Inga vera {note} var. x"]) == {
        f"Inga vera {note} var. x": f"ok|Inga|vera|var. x|{note}|"
    }


def test_parses_abbreviated_names(spark):
    cases = {
        "B. indica": ("indica", None),
        " indica ": ("indica", None),
        "B. affinis": ("affinis", None),
        "G. spinosa": ("spinosa", None),
        "L. cf flava": ("flava", "cf."),
        "cf. indica": ("indica", "cf."),
        "cf.indica": ("indica", None),
        "G. cf. sp.": (None, "cf."),
        "aff.": (None, "aff."),
    } | dict.fromkeys(["sp.", "G.", "G. sp", None], (None, None))
    transform = partial(names.split_epithets, column="cell")
    assert (
        apply_to_cells(spark, cases, transform, "epithet", "identification_qualifier")
        == cases
    )


def test_morphospecies_and_total_rows_are_not_reconciled_across_sources(spark):
    parsed_df = create_df(
        spark,
        "parse_status string, name_normalized string, epithet string",
        [
            ("ok", "Inga vera", "vera"),
            ("morphospecies", "Morfo-Espécie 1"),
            ("total_row",),
            (None,),
        ],
    )
    flagged_df = names.flag_reconcilable(parsed_df)
    scoped_df = names.scope_local_keys(
        flagged_df, "epithet", "reconcile_across_sources", F.lit("S#3")
    )
    assert rows(scoped_df, "parse_status", "epithet", "reconcile_across_sources") == [
        (None, None, True),
        ("morphospecies", "Morfo-Espécie 1 [S#3]", False),
        ("ok", "vera", True),
        ("total_row", None, False),
    ]


def test_blue_tag_takes_precedence_over_yellow(spark):
    blue_tags = [
        "0042",
        "Lacre azul 0042",
        "AZUL - 0042",
        "RBRv9 (LACRE AZUL 0042)",
        "LACRE AZUL 0042",
    ]
    cases = dict.fromkeys(blue_tags, ("azul", "LACRE AZUL 0042"))
    cases |= {" rbrv  09": ("amarelo", "rbrv 09")}
    cases |= dict.fromkeys([None, "", " ", "NA", "n/a"], ("null", None))
    cases |= dict.fromkeys(
        ["sem lacre", "0042 ?", "12-34", "RBRv9 caído"], ("unparseable", None)
    )
    transform = partial(tags.resolve_registration_tags, column="cell")
    assert (
        apply_to_cells(
            spark, cases, transform, "registration_status", "registration_number"
        )
        == cases
    )


def test_extracts_both_tags_unless_all_zeros(spark):
    cases = {
        "RBRv9 azul 01": ("B01", "Y9"),
        "RBRv9 caído": (None, "Y9"),
        "000": (None, None),
    }
    transform = partial(tags.extract_tags, column="cell")
    assert apply_to_cells(spark, cases, transform, "blue_tag", "yellow_tag") == cases
