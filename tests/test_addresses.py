"""Tests for address parsing, district name normalization and fuzzy address matching."""

import random
import re
from itertools import combinations

from doorstep.functions.places import STOP_WORDS
from doorstep.operators import addresses
from doorstep.operators.similar_addresses import fuzzy_address_matches
from tests.support.compare import collect_by_key, records, collect_tuples
from tests.support.rows import frame, listing, point, read_rows


def test_parses_address_formats(spark):
    cases = {
        "Ташкент, ул. Боғишамол, 6": ("Tashkent", None, "Bog'ishamol", "6"),
        "Toshkent,  Bog‘ishamol ko'chasi 6a": ("Tashkent", None, "Bog'ishamol", "6a"),
        "г. Қарши, Олмазор р-н, Ёшлик, дом 14, кв. 3": (
            "Qarshi",
            "Olmazor",
            "Yoshlik",
            "14",
        ),
        "Yoshlik 12-uy, Olmazor, Xiva": ("Khiva", "Olmazor", "Yoshlik", "12"),
        "7 Amir Temur street, Samarkand, O‘zbekiston": (
            "Samarkand",
            None,
            "Amir Temur",
            "7",
        ),
        "18 Ёшлик, Tashkent, Uzbekistan": ("Tashkent", None, "Yoshlik", "18"),
        "ДЖИЗАК\tЁШЛИК 4/2": ("Jizzakh", None, "Yoshlik", "4/2"),
        "Olmazor tumani, Termiz": ("Termez", "Olmazor", None, None),
        "Toshkent shahri, Mirzo Ulug'bek tumani, Yoshlik 9": (
            "Tashkent",
            "Mirzo Ulug'bek",
            "Yoshlik",
            "9",
        ),
        "Nukus, bozordan o'ngga, keyin chapga, Yoshlik 7": (
            "Nukus",
            None,
            "Yoshlik",
            "7",
        ),
        "Toshkent viloyati, Chirchiq shahri": ("Chirchiq", None, None, None),
        "Ташкентская область, г. Ангрен, ул. Бобур 3": ("Angren", None, "Bobur", "3"),
        "Yoshlik-2": (None, None, "Yoshlik", "2"),
        "Navoiy ko'chasi 12": (None, None, "Navoiy", "12"),
        "Buxoro yo'li 3, Toshkent": ("Tashkent", None, "Buxoro Yo'li", "3"),
        "8 Mart ko'chasi 5": (None, None, "8 Mart", "5"),
        "8 Mart ko'chasi": (None, None, "8 Mart", None),
        "ул. 8 Марта, 12": (None, None, "8 Marta", "12"),
        "Нукус, 40 лет Победы 3а": ("Nukus", None, "40 Let Pobedi", "3a"),
        "100100, Toshkent, Bobur ko'chasi 5": ("Tashkent", None, "Bobur", "5"),
        "Bobur ko'chasi 5, 12-xonadon, Toshkent 100100": (
            "Tashkent",
            None,
            "Bobur",
            "5",
        ),
        "Yunusobod 4-mavze, 15": (None, None, "Yunusobod 4-mavze", "15"),
        "Чиланзар квартал 7, дом 2": (None, None, "Chilanzar Kvartal 7", "2"),
        "район Чиланзар": (None, "Chilanzar", None, None),
        "Ташкент, р-н Олмазор ул. Ёшлик 9": ("Tashkent", "Olmazor", "Yoshlik", "9"),
        "Фергана": ("Fergana", None, None, None),
        " ": (None, None, None, None),
    }
    listings_df = frame(
        spark,
        "listings",
        [*(listing(text, address_raw=text) for text in cases), listing("none")],
    )
    actual = collect_by_key(
        addresses.parse_address_fields(listings_df),
        "id",
        "city",
        "district",
        "street",
        "house_number",
    )
    assert actual == cases | {"none": (None,) * 4}


def test_normalizes_district_spellings(spark):
    expected = {
        "Chilonzor tumani": "Chilonzor tumani",
        " CHILONZOR  Tumani": "Chilonzor tumani",
        "Чилонзор тумани": "Chilonzor tumani",
        "Чиланзарский район": "Chilonzor tumani",
        "Chilanzar District": "Chilonzor tumani",
        "Mirzo Ulug‘bek tumani": "Mirzo Ulug‘bek tumani",
        "Мирзо-Улугбекский район": "Mirzo Ulug‘bek tumani",
        "Qorasuv tumani": "Qorasuv tumani",
        "Korasuv tumani": "Korasuv tumani",
        "Қорасув район": "Qorasuv tumani",
        "Карасув район": "Карасув район",
    }
    stored_df = frame(
        spark,
        "district string",
        [(name,) for name in [*expected, None, " ", *["Чиланзарский район"] * 5]],
    )
    geocoded_df = frame(spark, "district string", [("Chilonzor tumani",)])
    assert (
        collect_by_key(
            addresses.build_district_mapping(stored_df, geocoded_df),
            "spelling",
            "district",
        )
        == expected
    )


def words(address: str | None) -> set[str]:
    return {
        word
        for word in re.findall("[0-9a-zа-яёўқғҳ]+", (address or "").lower())
        if len(word) > 2
    } - set(STOP_WORDS)


def assert_best_matches(spark, ads: list[dict], share: float = 1, **options) -> None:
    located = {
        ad["id"]: (words(ad["address_raw"]), ad["location"])
        for ad in ads
        if ad["location"]
    }
    unlocated = {
        ad["id"]: words(ad["address_raw"])
        for ad in ads
        if not ad["location"] and words(ad["address_raw"])
    }
    best_similarity = {
        ad_id: max(
            len(query_tokens & candidate_tokens) / len(query_tokens | candidate_tokens)
            for candidate_tokens, _ in located.values()
        )
        for ad_id, query_tokens in unlocated.items()
    }
    matches = records(fuzzy_address_matches(frame(spark, "listings", ads), **options))
    assert len({match["id"] for match in matches}) == len(matches)
    num_best_matches = sum(
        match["similarity"] == best_similarity[match["id"]] for match in matches
    )
    assert (
        num_best_matches
        >= share * sum(similarity >= 0.6 for similarity in best_similarity.values())
        > 0
    )
    for match in matches:
        query_tokens, (candidate_tokens, location) = (
            unlocated[match["id"]],
            located[match["match_id"]],
        )
        assert (
            match["similarity"]
            == len(query_tokens & candidate_tokens)
            / len(query_tokens | candidate_tokens)
            >= 0.6
        )
        assert point(match["lon"], match["lat"]) == location


def test_finds_best_match_for_sample_addresses(spark, data_dir):
    assert_best_matches(spark, read_rows(data_dir, "listings"))


def test_finds_best_match_for_addresses_of_any_length(spark, either_size):
    rng = random.Random(4)
    vocabulary = [f"soz{n}" for n in range(26)]
    ads = [
        listing(
            n,
            address_raw=" ".join(rng.sample(vocabulary, rng.randrange(22))),
            location=point(n, 0) if n % 2 else None,
        )
        for n in range(600)
    ]
    assert_best_matches(spark, ads, share=0.95)


def test_long_addresses_with_common_tokens_match_at_similarity_threshold(spark):
    rng, ads = random.Random(5), []
    for n in range(600):
        tokens = [f"soz{token_id}" for token_id in rng.sample(range(200), 15)]
        ads += [listing(n, address_raw=" ".join(tokens[:12]), location=point(n, 0))]
        ads += [listing(f"lost {n}", address_raw=" ".join(tokens[3:]), location=None)]
    assert_best_matches(spark, ads, share=0.95)


def test_finds_match_among_shorter_candidates_with_shared_tokens(spark, either_size):
    # Synthetic addresses: each combination of shared tokens also occurs in several shorter ones below the similarity threshold.
    shared_tokens = [f"soz{n}" for n in range(6)]
    distractors = [
        [*subset, *(f"uy{n}x{i}" for i in range(3))]
        for subset in combinations(shared_tokens, 4)
        for n in range(40)
    ]
    ads = [
        listing(n, address_raw=" ".join(tokens), location=point(1, 0))
        for n, tokens in enumerate(distractors)
    ]
    ads += [
        listing(
            "match",
            address_raw=" ".join([*shared_tokens, "bir", "ikki"]),
            location=point(2, 0),
        )
    ]
    for n in range(9):
        ads += [
            listing(
                f"lost {n}",
                address_raw=" ".join([*shared_tokens, f"eski{n}", f"yangi{n}"]),
                location=None,
            )
        ]
    assert_best_matches(spark, ads)


def test_finds_best_match_despite_poor_initial_candidates(spark):
    rng = random.Random(6)
    vocabulary = [f"soz{n}" for n in range(70)]
    texts = [
        " ".join(rng.sample(vocabulary[: size * 3 // 2 + 2], size))
        for size in [*range(1, 46)] * 8
    ]
    ads = [
        listing(n, address_raw=text, location=point(n, 0) if n % 2 else None)
        for n, text in enumerate(texts)
    ]
    assert_best_matches(spark, ads, orders=1)
