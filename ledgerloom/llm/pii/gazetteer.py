"""Lowercase word lists for the labelers. They need not be exhaustive, since the classifier generalises from them."""

from dataclasses import dataclass


def _to_word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


@dataclass(frozen=True)
class Gazetteer:
    """Common English, German, French and Spanish entries. Pass larger lists for better recall of names."""

    given_names: frozenset[str] = _to_word_set(
        "alice ana anna antonio barbara carlos carmen claire daniel david elena elizabeth emily emma françois hans "
        "isabel james jane javier jean jennifer john josé juan julia klaus laura linda lucía lukas luis manuel maria "
        "maría marie mary michael nicolas olivia patricia paul peter pierre richard robert sabine sarah sophie stefan "
        "susan thomas ursula william"
    )
    family_names: frozenset[str] = _to_word_set(
        "anderson becker bernard brown davis dubois dupont durand fernández fischer garcia garcía gonzález hoffmann "
        "johnson jones laurent lefebvre lópez martin martínez meyer miller moreau müller pérez rodríguez sánchez "
        "schmidt schneider smith taylor thompson wagner weber williams wilson"
    )
    street_words: frozenset[str] = _to_word_set(
        "allee avenida avenue boulevard calle drive gasse lane platz road rue strasse straße street weg"
    )
    mail_words: frozenset[str] = _to_word_set(
        "com de edu es fr gmail gmx hotmail mail net org outlook yahoo"
    )
    impersonal_words: frozenset[str] = _to_word_set(
        "airport bank chapter college company contact corporation dear foundation general hello hospital inc "
        "institute license ltd madame monsieur mr mrs ms dr frau herr museum national page public section señor "
        "señora the university version"
    )


DEFAULT_GAZETTEER = Gazetteer()

# Context words that typically precede each kind of PII.
CUE_WORDS = {
    "national_id": _to_word_set(
        "ssn social security taxpayer passport ausweis dni insee"
    ),
    "local_phone": _to_word_set(
        "call cell fax handy mobile móvil phone tel telefon teléfono telephone téléphone"
    ),
    "account": _to_word_set(
        "account card carte compte cuenta iban karte konto mastercard tarjeta visa"
    ),
    "birth_date": _to_word_set(
        "birth birthday born dob geboren geburtsdatum nacida nacido nacimiento naissance né née"
    ),
    "ipv6": _to_word_set("address client host ip ipv6"),
    "secret": _to_word_set(
        "apikey auth bearer clave clé credential key passwd password passwort secret token"
    ),
    "address": _to_word_set(
        "address adresse anschrift dirección habite lives living resides vive wohnt"
    ),
    "masked_email": _to_word_set(
        "contact correo courriel email kontakt mail reach write"
    ),
    "name": _to_word_set(
        "dear dr frau herr madame mme monsieur mr mrs ms name named nom nombre prof señor señora signed"
    ),
}
# Context words that typically precede a non-PII number or code.
NON_PII_CUE_WORDS = _to_word_set(
    "build checksum commit digest doi figure hash invoice isbn md5 order published release released revision serial "
    "sha sha1 sha256 sku ticket tracking updated uuid version"
)
