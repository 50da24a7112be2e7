"""A small table of labelled URLs to train the URL filter on.

The hosts are invented from everyday words and use reserved example domains.
"""

_SHAPES = (
    "https://www.{}.example.com/2021/05/story.html",
    "http://{}.example.net/page?id=3",
    "https://{}.example.org/",
    "https://shop.{}.example.com/items/17",
    "https://en.{}.example.org/about",
)

#: Names of hosts that sell gambling, drugs, loans, fakes or adult content, or that cheat, track or infect visitors.
_UNWANTED = """
vegas-casino casino24 royal-slots slot-machines poker-room texas-poker sports-betting bet-now betting-tips bingo-jackpot
roulette-bonus viagra-shop generic-viagra cialis-online pharmacy-discount weight-pills pills-store steroids-shop
instant-loans payday-cash no-credit-loans get-rich-fast easy-money make-money-now free-iphone prize-winner lottery-winner
replica-handbags fake-watches luxury-replica porn-movies free-porn sex-videos adult-dating hot-singles nude-cams xxx-live
escorts-city warez-files cracked-software serial-keygen torrent-movies free-downloads-crack adserver ad-click click-tracker
popup-ads banner-tracker buy-followers cheap-backlinks seo-spam link-exchange-farm spam-mailer phishing-bank account-verify-login
malware-drop virus-download crypto-doubler bitcoin-profit forex-signals miracle-diet lose-weight-fast hacked-accounts
""".split()

#: Names of ordinary hosts, among them words that share letters with the unwanted ones.
_WANTED = """
national-museum town-library river-school high-school-band state-university physics-department medical-journal
children-hospital city-council tax-authority fire-brigade public-transport railway-timetable weather-service
morning-paper evening-news local-news business-weekly science-magazine film-review theatre-tickets opera-house
string-quartet jazz-festival photo-gallery modern-art history-society family-tree gardening-club bird-observers
hiking-trails mountain-rescue sailing-school football-league chess-federation running-club cycling-routes swimming-pool
vegetarian-kitchen bread-baking coffee-roasters wine-growers farmers-market wooden-toys furniture-maker book-store
antique-maps sewing-patterns knitting-circle pottery-studio open-source-tools compiler-notes database-manual
programming-course linear-algebra statistics-lectures language-lessons dictionary encyclopedia translation-office
law-firm insurance-advice savings-bank housing-association architects engineering-works solar-energy water-supply
animal-shelter veterinary-clinic dentist nursing-home church-choir refugee-aid human-rights nature-reserve
essex-county middlesex sussex-walks betty-and-sons alphabet-games better-homes casino-history-museum pillow-factory
classical-studies slotted-shelves spamalot-musical crackers-and-cheese adriatic-travel advent-calendar analysis-group
winter-garden downtown-bakery download-statistics loanwords clicking-consonants watchmakers-guild replication-studies
""".split()


def _urls(names: list[str]) -> list[str]:
    return [_SHAPES[i % len(_SHAPES)].format(name) for i, name in enumerate(names)]


BLOCKED, ALLOWED = _urls(_UNWANTED), _urls(_WANTED)
