"""English, French, German and Spanish stop words. These are frequent in prose but rare in menus and tag lists."""

_ENGLISH = """
a about after all also an and any are as at be because been but by can could did do does for from had has have he her
his how i if in into is it its may more most no not of on one only or other our out over she should so some such than
that the their them then there these they this those to up was we were what when which while who will with would you
"""
_FRENCH = """
à au aussi aux avec ce ces cette comme dans de des du elle en est et été être il ils je la le les leur lui mais même
ne nous on ont ou où par pas plus pour que qui sa sans se ses si son sont sur tout très un une vous y
"""
_GERMAN = """
aber als am an auch auf aus bei bis das dass dem den der des die durch ein eine einem einen einer er es für hat haben
ich im in ist mit nach nicht noch nur oder sich sie sind so über um und von vor war werden wie wir wird zu zum zur
"""
_SPANISH = """
a al como con cuando de del desde el ella en entre es esta este fue ha hay la las le lo los más me muy no o para pero
por que se ser si sin sobre son su sus también un una y ya
"""

STOP_WORDS = frozenset(f"{_ENGLISH}{_FRENCH}{_GERMAN}{_SPANISH}".split())
