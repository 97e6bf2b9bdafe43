"""Per-script reference data for detecting personal names and generating synthetic ones."""

from dataclasses import dataclass

FEMALE_NAME = "female_name"
MALE_NAME = "male_name"
SURNAME = "surname"
NAME_ROLES = (FEMALE_NAME, MALE_NAME, SURNAME)


@dataclass(frozen=True)
class Script:
    """A script's letters, common given names, and suffixes that make synthetic names plausible.

    A surname whose last letter is in ``female_marks`` uses ``female_surname_ending``.
    """

    name: str
    consonants: str
    vowels: str
    given_names: dict[str, list[str]]
    endings: dict[str, str]
    female_marks: str = ""
    female_surname_ending: str = ""


LATIN = Script(
    name="Latin",
    consonants="bdfghklmnprstv",
    vowels="aeiou",
    given_names={
        FEMALE_NAME: """
            Alice Ana Anna Anne Barbara Camille Carmen Claire Claudia Elena Elizabeth Emily Emma
            Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía
            Maria María Marie Mary Monika Nathalie Olivia Patricia Petra Priya Sarah Sophie Susan
            """.split(),
        MALE_NAME: """
            Ahmed Andreas Andrew Antonio Bob Carlos Charles Daniel David François George Hans
            Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael
            Michel Miguel Mohammed Paul Pedro Peter Pierre Richard Robert Stefan Steven Thomas
            William Wolfgang
            """.split(),
    },
    endings={FEMALE_NAME: "na", MALE_NAME: "rio", SURNAME: "ler"},
)
CYRILLIC = Script(
    name="Cyrillic",
    consonants="бвгдзклмнпрст",
    vowels="аеиоу",
    given_names={
        FEMALE_NAME: "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
        MALE_NAME: "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей".split(),
    },
    endings={FEMALE_NAME: "на", MALE_NAME: "мир", SURNAME: "нов"},
    female_marks="ая",
    female_surname_ending="нова",
)
GREEK = Script(
    name="Greek",
    consonants="βγδκλμνπρστ",
    vowels="αειο",
    given_names={
        FEMALE_NAME: "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
        MALE_NAME: "Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
    },
    endings={FEMALE_NAME: "νία", MALE_NAME: "νος", SURNAME: "δάκης"},
    female_marks="αηυ",
    female_surname_ending="δάκη",
)
SCRIPTS = (LATIN, CYRILLIC, GREEK)

# Honorifics, keyed by the role they imply for an unrecognized first name. Some are gender-neutral.
TITLES = {
    FEMALE_NAME: "Frau Madame Miss Mlle Mme Mrs Ms Señora Sra Srta".split(),
    MALE_NAME: "Herr Monsieur Mr Señor Sir Sr".split(),
    SURNAME: "Dr Mx Prof".split(),
}

# Lowercase particles that can appear within a name.
PARTICLES = (
    "al bin da de del della den der di dos du ibn la le ten ter van von zu".split()
)


def given_names(role: str) -> list[str]:
    return [name for script in SCRIPTS for name in script.given_names[role]]
