"""Labeling functions that vote on a candidate span: 1 for PII, -1 for not PII, 0 to abstain."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    concat,
    conv,
    left,
    lit,
    split,
    substr,
    substring_index,
    when,
)

from sellerhouse.llm.expressions import let
from sellerhouse.llm.pii_patterns import passes_luhn

# Gazetteers: common given and family names in English, Spanish, French and German; street types;
# card network prefixes and IBAN country codes; access key prefixes.
GIVEN_NAMES = (
    "Alice|Andreas|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Claire|Daniel|David|Elizabeth|Emily|"
    "Emma|Hans|Isabel|James|Jane|Jean|Jennifer|John|José|Joseph|Juan|Julia|Klaus|Laura|Linda|Luis|"
    "Maria|Marie|Mary|Michael|Michel|Patricia|Paul|Peter|Pierre|Richard|Robert|Sarah|Sophie|Susan|"
    "Thomas|Ursula|William"
)
FAMILY_NAMES = (
    "Anderson|Becker|Bernard|Brown|Davis|Dubois|Durand|Fernández|Fischer|García|Garcia|González|"
    "Johnson|Jones|López|Martin|Martínez|Meyer|Miller|Moreau|Müller|Rodríguez|Schmidt|Schneider|"
    "Smith|Taylor|Wagner|Weber|Williams|Wilson"
)
STREET_TYPES = (
    "Avenue|Ave|Boulevard|Blvd|Calle|Court|Drive|Lane|Place|Road|Rd|Rue|Street|Way"
)
ACCOUNT_PREFIXES = r"3[47]|4|5[1-5]|6011|65|(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)\d"
KEY_PREFIXES = "AKIA|ASIA|AIza|gh[opsu]_|glpat-|sk_live_|xox[abp]-"

# Typical formats for each PII kind, and formats that indicate a false positive.
TYPICAL_SHAPES = {
    "account": r"^(\d{15,19}|\d{4}([ -]\d{4,6}){2,3}|[A-Z]{2}\d\d[A-Z0-9]{4}\d{7}[A-Z0-9]*)$",
    "identity": r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)",
    "telephone": r"^(\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}$|^0\d( \d\d){4}$",
    "secret": r"^([0-9a-f]{32,}|[A-Z0-9]{20}|(?=[^a-z]*[a-z])(?=[^A-Z]*[A-Z])(?=\D*\d)\w{24,})$",
}
ATYPICAL_SHAPES = {
    "account": r"^97[89]|[./]|0{8}",
    "telephone": r"^(19|20)\d\d[ /-]+(19|20)\d\d$|^\d+\.\d+$|^\d{1,3}([ .]\d{3})+$|0{6}",
    "secret": r"^(\p{Lu}?\p{Ll}++[.!?]?$|[a-z]++-[a-z]++-)",
    "name": r"(?<!\S)(\S++) \1(?!\S)|^(A|An|The|Der|Die|Das|El|La|Le|Les|Los|New|San|Saint) ",
}

# Keywords just before a span that indicate its PII kind, or that it is not PII.
CUES = {
    "account": "account|acct|card|carte|compte|cuenta|iban|karte|konto|mastercard|tarjeta|visa",
    "identity": "insurance|security|ssn|tax id",
    "birthdate": "birth|birthday|born|dob|geboren|nacid[oa]|née? le",
    "telephone": "call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone",
    "secret": "api_?key|bearer|key|passwd|password|passwort|pwd|secret|token",
    "address": "address|adresse|deliver to|dirección|lives at|ship to",
    "name": "dr|frau|herr|mme|mr|mrs|ms|name|prof|regards|señora?|signed",
}
NEGATIVE_CUES = (
    "build|checksum|commit|doi|hash|invoice|isbn|md5|order|serial|sha-?\\d*|sku|version"
)
# Keywords that follow a person's name, and keywords that follow a quantity or end an institution name.
PERSON_RIGHT_CUES = "asked|lives|replied|said|says|told|was born|wrote"
NON_PERSON_RIGHT_CUES = (
    "airport|bytes|college|company|dollars|eur|euros|foundation|gmbh|hospital|inc|km|ltd|museum|"
    "people|school|university|usd"
)


def shape(span: Column) -> Column:
    """Vote on whether the span's value has a typical or atypical format for its kind."""
    return _vote(
        _matches_kind_pattern(span, span["value"], TYPICAL_SHAPES),
        _matches_kind_pattern(span, span["value"], ATYPICAL_SHAPES),
    )


def checksum(span: Column) -> Column:
    """Vote on check digits. Only an invalid IBAN gets -1, as other account numbers may have none."""
    value = span["value"]
    rotated_chars = split(concat(substr(value, lit(5)), left(value, lit(4))), "")

    def update_mod97(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    is_valid_iban = aggregate(rotated_chars, lit(0), update_mod97) == 1
    return (
        when(span["kind"] != "account", 0)
        .when(value.rlike("^[A-Z]"), when(is_valid_iban, 1).otherwise(-1))
        .otherwise(passes_luhn(value).cast("int"))
    )


def gazetteer(span: Column) -> Column:
    """Vote 1 for a gazetteer match, and -1 for an address without a known street type."""
    patterns = {
        "account": f"^(?:{ACCOUNT_PREFIXES})",
        "secret": f"^(?:{KEY_PREFIXES})",
        "address": f" (?:{STREET_TYPES})(?!\\S)",
        "name": f"(?<!\\S)(?:{GIVEN_NAMES}) | (?:{FAMILY_NAMES})$",
    }
    in_gazetteer = _matches_kind_pattern(span, span["value"], patterns)
    return when(in_gazetteer, 1).when(span["kind"] == "address", -1).otherwise(0)


def left_context(span: Column) -> Column:
    """Vote on cues in the last few words before the span."""

    def build_cue_pattern(keywords: str) -> str:
        return rf"(?iu)(?<!\p{{L}})(?:{keywords})(?:[ _.]+(?:at|is|me|no|number|on|us))*\P{{L}}*$"

    cue_patterns = {
        kind: build_cue_pattern(keywords) for kind, keywords in CUES.items()
    }
    before = span["before"]
    return _vote(
        _matches_kind_pattern(span, before, cue_patterns),
        before.rlike(build_cue_pattern(NEGATIVE_CUES)),
    )


def right_context(span: Column) -> Column:
    """Vote on cues in the word after the span or in the span's last word."""
    last_word = substring_index(span["value"], " ", -1)
    has_person_cue = span["after"].rlike(rf"^,? (?:{PERSON_RIGHT_CUES})\b")
    has_non_person_cue = concat(last_word, span["after"]).rlike(
        rf"(?i)^(\S++ )?(?:{NON_PERSON_RIGHT_CUES})\b"
    )
    return _vote((span["kind"] == "name") & has_person_cue, has_non_person_cue)


VALUE_LABELERS = (shape, checksum, gazetteer)
CONTEXT_LABELERS = (left_context, right_context)
LABELERS = (*VALUE_LABELERS, *CONTEXT_LABELERS)


def labeler_votes(span: Column) -> Column:
    """Return an array with one vote for each of the ``LABELERS``.

    The value labelers abstain when the context indicates a false positive, such as a commit hash.
    Such values look like real PII, so the errors of those labelers would be correlated.
    """

    def combine_votes(context_votes: Column) -> Column:
        has_negative_context = array_min(context_votes) < 0
        value_votes = (
            when(has_negative_context, 0).otherwise(labeler(span))
            for labeler in VALUE_LABELERS
        )
        return concat(array(*value_votes), context_votes)

    return let(array(*(labeler(span) for labeler in CONTEXT_LABELERS)), combine_votes)


def _matches_kind_pattern(
    span: Column, text: Column, patterns: Mapping[str, str]
) -> Column:
    matches = (
        when(span["kind"] == kind, text.rlike(pattern))
        for kind, pattern in patterns.items()
    )
    return coalesce(*matches, lit(False))


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return when(is_negative, -1).when(is_positive, 1).otherwise(0)
