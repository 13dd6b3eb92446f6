"""Common given names by gender and script, and honorific titles."""

FEMALE, MALE = "female", "male"

GIVEN_NAMES = {
    (FEMALE, "latin"): (
        "alice anna barbara camille carmen claire elena elizabeth emily emma hannah isabel jane jennifer julia laura "
        "linda lucia maria marie mary monika olivia sarah sofia sophie susan ursula"
    ).split(),
    (MALE, "latin"): (
        "andreas antonio carlos charles daniel david diego george hans jacques james javier john jose juan klaus louis "
        "michael miguel paul peter pierre richard robert stefan thomas william wolfgang"
    ).split(),
    (
        FEMALE,
        "cyrillic",
    ): "анна дарья екатерина елена ирина мария наталья ольга светлана татьяна".split(),
    (
        MALE,
        "cyrillic",
    ): "александр алексей андрей владимир дмитрий иван михаил николай павел сергей".split(),
    (FEMALE, "greek"): "αικατερίνη βασιλική γεωργία ελένη μαρία σοφία".split(),
    (MALE, "greek"): "γιώργος δημήτρης ιωάννης κώστας νίκος παναγιώτης".split(),
}
GENDER_OF_NAME = {
    name: gender for (gender, _), names in GIVEN_NAMES.items() for name in names
}

TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Sr Sra Señor Señora Господин Госпожа".split()
# Lowercase particles that may precede a family name.
PARTICLES = "bin da de del der di du la le van von".split()

# Gender-specific name suffixes, with the most common first. Surrogates preserve them.
GENDER_ENDINGS = {
    (FEMALE, "latin"): ("a",),
    (MALE, "latin"): ("o",),
    (FEMALE, "cyrillic"): ("ина", "ова", "ева", "ская"),
    (MALE, "cyrillic"): ("ин", "ов", "ев", "ский"),
    (FEMALE, "greek"): ("η", "ου"),
    (MALE, "greek"): ("ος", "ης", "ας"),
}
