"""Stop words for English, German, French and Spanish."""

_BY_LANGUAGE = {
    "en": "a an and are as at be but by for from has have he i in is it not of on or that the they this to was we "
    "were which will with you",
    "de": "als am an auch auf aus bei das dass dem den der des die ein eine es für ich im in ist mit nach nicht sich "
    "sie sind und von war wie zu",
    "fr": "à au avec ce dans de des du elle en est et il je la le les ne nous on par pas plus pour que qui se sont "
    "sur un une vous",
    "es": "a al como con de del el en es está la las le lo los más no o para pero por que se son su sus un una y",
}

STOP_WORDS = frozenset(
    word for words in _BY_LANGUAGE.values() for word in words.split()
)
