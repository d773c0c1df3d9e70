"""Word lists for detecting personal names in three scripts, and column expressions for generating surrogates."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from logmill.llm.keyed import seeded_choice


class Script(NamedTuple):
    """A script's common given names, plus the letters and suffixes used to generate synthetic names."""

    female_names: str
    male_names: str
    consonants: str
    vowels: str
    female_endings: str
    male_endings: str
    family_endings: str


SCRIPTS = {
    "Latin": Script(
        "Alice Anna Barbara Camille Carmen Chloé Claire Elena Elizabeth Emily Emma Greta Isabel Jane Jennifer Jessica "
        "Julia Karen Laura Linda Lucía Maria María Marie Mary Monika Nathalie Olivia Patricia Sabine Sarah Sofia "
        "Sophie Susan Ursula",
        "Ahmed Antonio Carlos Charles Daniel David Diego François George Hans Jacques James Javier John José Joseph "
        "Juan Jürgen Klaus Luis Manuel Michael Miguel Mohammed Paul Peter Pierre Richard Robert Stefan Thomas "
        "William Wolfgang",
        "bdfgklmnprstv",
        "aeiou",
        "lia na ra ssa nne",
        "n ro mus rt ld",
        "son ley ton ner rez mont",
    ),
    "Cyrillic": Script(
        "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        "бвгдзклмнпрст",
        "аеиоу",
        "на мила лия",
        "мир слав дий",
        "нов лев рин",
    ),
    "Greek": Script(
        "Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
        "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
        "βγδκλμνπρστ",
        "αειο",
        "νη λία ρα",
        "νος ρης λας",
        "πούλ ράτ λέκ",
    ),
}
FEMALE_NAMES = tuple(
    name for script in SCRIPTS.values() for name in script.female_names.split()
)
MALE_NAMES = tuple(
    name for script in SCRIPTS.values() for name in script.male_names.split()
)

# Honorifics in English, German, French and Spanish.
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mlle", "Señora", "Sra")
MALE_TITLES = ("Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr")
NEUTRAL_TITLES = ("Dr", "Prof", "Mx")

_ATTEMPTS_WITH_REAL_NAMES = 2


def invent_given_name(
    female: bool, name: Column, seed: Column, attempt: Column
) -> Column:
    """Generate a given name of the requested gender in the same script as ``name``.

    Early attempts pick a common name; later attempts generate a synthetic one.
    """

    def generate(script: Script) -> Column:
        common = seeded_choice(
            seed, 0, (script.female_names if female else script.male_names).split()
        )
        synthetic = _generate_name(
            script,
            script.female_endings if female else script.male_endings,
            seed,
            attempt,
        )
        return F.when(attempt < _ATTEMPTS_WITH_REAL_NAMES, common).otherwise(synthetic)

    return _dispatch_by_script(name, generate)


def invent_family_name(name: Column, seed: Column, attempt: Column) -> Column:
    """Generate a synthetic family name in the same script as ``name``, also matching its gender for Greek names."""
    greek_suffix = (
        F.when(~name.rlike(r"^\p{IsGreek}"), "")
        .when(name.endswith("ς"), "ος")
        .otherwise("ου")
    )
    stem = _dispatch_by_script(
        name,
        lambda script: _generate_name(script, script.family_endings, seed, attempt + 2),
    )
    return F.concat(stem, greek_suffix)


def family_of(name: Column) -> Column:
    """Strip the feminine suffix from a Cyrillic family name so that relatives map to the same name."""
    return F.regexp_replace(name, "(?<=ов|ев|ин)а$", "")


def in_gender_of(family: Column, mention: Column) -> Column:
    """Append the Cyrillic feminine suffix to ``family`` if ``mention`` has it."""
    return F.when(family_of(mention) == mention, family).otherwise(
        F.concat(family, F.lit("а"))
    )


def _dispatch_by_script(name: Column, generate: Callable[[Script], Column]) -> Column:
    cases = (
        F.when(name.rlike(rf"^\p{{Is{label}}}"), generate(script))
        for label, script in SCRIPTS.items()
    )
    return F.coalesce(*cases, generate(SCRIPTS["Latin"]))


def _generate_name(
    script: Script, suffixes: str, seed: Column, n_syllables: Column
) -> Column:
    def generate_syllable(index: Column) -> Column:
        return F.concat(
            seeded_choice(seed, index, script.consonants),
            seeded_choice(seed, -index, script.vowels),
        )

    stem = F.array_join(
        F.transform(
            F.sequence(F.lit(1), F.greatest(n_syllables, F.lit(1))), generate_syllable
        ),
        "",
    )
    return F.initcap(F.concat(stem, seeded_choice(seed, 0, suffixes.split())))
