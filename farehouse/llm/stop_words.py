"""Common stop words, whose frequency distinguishes prose from menus, lists and noise."""

# Articles, prepositions, conjunctions, pronouns and auxiliary verbs of English, German, French and Spanish.
_BY_LANGUAGE = {
    "en": """a an and are as at be been but by can for from had has have he her his if in is it its not of on or our
        she that the their there they this to was we were which who will with would you""",
    "de": """aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich
        im in ist mit nach nicht oder sich sie sind und von war wie wir wird zu""",
    "fr": """à au aux avec ce cette dans de des du elle en est et il ils je la le les mais ne nous on ou par pas plus
        pour que qui sa se ses son sont sur un une vous""",
    "es": """a al como con de del el en es esta este fue ha la las le lo los más no o para pero por que se si sin son
        su sus un una y ya""",
}

STOP_WORDS = frozenset(
    word for words in _BY_LANGUAGE.values() for word in words.split()
)
