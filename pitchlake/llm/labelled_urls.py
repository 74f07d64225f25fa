"""A small table of labelled urls, without scheme, made up to train the url filter.

Besides whole urls it has single words as hosts: words that sites of either kind often
have in their names, so that the filter judges names it has never seen.
"""

ALLOWED = """
news.harbour-times.example/en/2024/05/city-council-votes
www.riverside-school.example/about/
blog.gardeners-corner.example/en/112.html
docs.openmaps.example/guide/install
www.national-library.example/de/katalog/88
m.weather-today.example/fr/paris
museum.example/es/exposiciones/14
university.example/en/research/physics
www.cooking-at-home.example/recipes/lentil-soup
forum.bicycle-repair.example/t/4711
science-weekly.example/articles/quantum
www.town-hall.example/de/amt/formulare
blog.lena-writes.example/2023/notes
shop.bookbinder.example/en/paper/10
health.ministry.example/fr/vaccins
encyclopedia.example/wiki/Otter
www.football-results.example/en/season/2024
travel.slow-trains.example/it/roma
code.small-tools.example/en/projects/7
podcast.history-hour.example/episodes/31
www.hospital-north.example/en/visitors
m.local-radio.example/en/schedule
kids.space-club.example/en/planets.html
www.tenants-union.example/es/ayuda
archive.old-photos.example/en/1920/55
www.chess-club.example/de/turnier/3
data.statistics-office.example/en/table/9
www.theatre-lane.example/fr/programme
blog.thoughts-on-tea.example/en/676
orchestra.example/en/770
www.birds-of-the-north.example/en/25
m.language-lessons.example/es/853
lectures.example/en/369
www.parish-news.example/en/533
therapy-centre.example/en/12
www.thatcher-roofing.example/en/34
blog.nation-and-state.example/de/71
www.eastern-tidings.example/fr/825
m.thorn-and-heather.example/en/148.html
www.transit-authority.example/en/lines
water-board.example/en/978
observatory.example/de/180/
www.handmade-tiles.example/en/471
blog.rest-and-motion.example/fr/10
interesting-things.example/en/612
www.winter-sports.example/de/skilanglauf
cards-for-friends.example/en/birthday
letters-to-the-editor.example/en/455
www.free-library.example/en/loans
adventure-club.example/en/hikes

academy advice animals art association astronomy bakery bank baseball bicycle biology
books bridge business camera castle cathedral charity chemistry children cinema citizen
classic climate coffee college community computer concert cooking council country craft
culture daily dance design dictionary digital doctor economy education energy engineer
environment events family farmers fashion festival film finance fishing flowers food
forest foundation free furniture gallery garden gazette geography government guide health
history holiday home hospital hotel house institute insurance journal kitchen language law
library life linux local magazine maps market mathematics medicine mountain museum music
nature network news office online open orchestra outdoor painting parents park photo
physics planet poetry police politics post press project property public radio railway
recipes repair research restaurant review river safety school science server service shop
society software solar sports station stories street student studio sunday support teacher
technology theatre times today tours town track traffic training transport travel trust
university valley video village volunteer water weather wedding wiki wildlife windows
winter women world writers yoga youth
""".split()

BLOCKED = """
www.casino-royal.example/en/14
online-casino.example/fr/bonus
best-casino-slots.example/en/57
m.sports-betting.example/es/254
lucky-bets.example/en/27
poker-jackpot.example/en/88
cheap-meds-online.example/en/450
buy-pills-here.example/en/680
discount-viagra.example/de/31
www.weight-loss-pills.example/en/926/
www.adult-videos.example/es/18
xxx-porn-tube.example/en/3
hot-adult-dating.example/fr/404
live-sex-cams.example/en/6
link-farm.example/en/1
seo-spam-links.example/de/99
m.spam-blog-network.example/en/510
click-ads-server.example/fr/7
tracking-pixel-ads.example/en/345
pop-up-ads.example/es/64
free-money-fast.example/en/11
get-rich-quick.example/en/808
fake-watches-replica.example/de/52
cheap-replica-bags.example/en/41
payday-loans-now.example/en/76
cracked-software-keygen.example/en/18
www.warez-downloads.example/fr/33
phishing-login-verify.example/en/2
account-verify-secure-login.example/en/5
winner-prize-claim.example/es/29
www.bitcoin-doubler.example/en/60
miracle-cure-pills.example/en/13
casino-bonus.example/es/21
bets-and-odds.example/en/90
adult-shop-xxx.example/en/640
pills-without-prescription.example/en/123
spam-links.example/fr/85
ads-network-track.example/de/240
slots-casino-jackpot.example/en/371
win-free-prizes.example/en/19
casino.example/en/505
pills.example/en/66

ads adserver adult affiliate-spam backlinks baccarat betting bets bingo-bonus blackjack
bookmaker botnet camgirls casino cheap cialis clickbait clickfraud counterfeit crack
doorway-pages drugs-no-prescription erotic escorts fake-id fetish freebies
gamble gambling get-rich hacked hardcore hentai hookup jackpot keygen keylogger kinky
levitra lottery lotto malware milf naked nude odds payday pharma phish phishing pills
pirated poker popunder popups porn porno ransomware replica roulette scam sex sexy
slots spam spambot spyware steroids stripper sportsbook tramadol tracker trackers
trojan valium viagra virus-alert wager warez webcam-sex win winnings xanax xxx
""".split()
